WITH agreed AS (
    SELECT file_id, table_name, column_name
    FROM {{export_headers}} JOIN {{raw_columns}} USING (table_name)
), found AS (
    SELECT file_id, table_name, unnest(names) AS column_name
    FROM {{export_headers}} SEMI JOIN agreed USING (file_id)
), findings AS (
    SELECT *, 'missing' AS finding FROM (FROM agreed EXCEPT FROM found)
    UNION ALL SELECT *, 'unexpected' FROM (FROM found EXCEPT FROM agreed)
    UNION ALL SELECT *, 'repeated' FROM found GROUP BY ALL HAVING count(*) > 1
)
SELECT *, (SELECT count(*) FROM export_lines WHERE file_id = findings.file_id) AS line_count
FROM findings
