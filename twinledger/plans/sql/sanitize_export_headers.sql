SELECT *, count(*) OVER (PARTITION BY file_id, column_name) > 1 AS collides
FROM (
    SELECT file_id, generate_subscripts(names, 1)::INTEGER AS position, table_name,
        unnest(raw_names) AS raw_name, unnest(names) AS column_name
    FROM {{export_headers}}
)
