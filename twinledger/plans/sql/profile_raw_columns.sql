SELECT table_name, column_name, coalesce(sum(copies), 0)::BIGINT AS row_count,
    coalesce(sum(copies) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
    coalesce(sum(copies) FILTER ({{stripped(cell)}} = ''), 0)::BIGINT AS blank_count,
    count(cell) AS distinct_count,
    min(length(cell))::INTEGER AS min_length, max(length(cell))::INTEGER AS max_length,
    first(cell ORDER BY copies DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
    coalesce(max(copies) FILTER (cell IS NOT NULL), 0) AS top_count
FROM {{raw_columns}}
LEFT JOIN (SELECT table_name, column_name, cell, count(*) AS copies FROM {{raw_cells}} GROUP BY ALL)
    USING (table_name, column_name)
GROUP BY table_name, column_name
