SELECT file_id, column_name,
    CASE WHEN count(cell) = 0 THEN 'empty'
        WHEN bool_and(regexp_full_match(cell, '[Tt][Rr][Uu][Ee]|[Ff][Aa][Ll][Ss][Ee]'))
            THEN 'boolean'
        WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]{1,18}')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(cell) AS value_count, count(line_id) - count(cell) AS null_count
FROM (SELECT file_id, unnest(names) AS column_name FROM {{export_headers}} WHERE loadable)
LEFT JOIN {{loaded_cells}} USING (file_id, column_name)
GROUP BY file_id, column_name
