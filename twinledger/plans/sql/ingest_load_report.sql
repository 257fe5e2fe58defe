SELECT file_id, headers.table_name, loadable, count(line_id) AS line_count,
    count(cells) AS loaded_rows, count(line_id) - count(cells) AS rejected_rows,
    coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells
FROM {{export_headers}} AS headers LEFT JOIN {{stream_export_ingest}} USING (file_id)
GROUP BY ALL
