-- Every cell of every loaded line, under its column's name.
SELECT line_id, file_id, headers.table_name, unnest(names) AS column_name, unnest(cells) AS cell
FROM {{stream_export_ingest}} JOIN {{export_headers}} AS headers USING (file_id)
WHERE outcome = 'loaded'
