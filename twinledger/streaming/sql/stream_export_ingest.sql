SELECT line_id, file_id, table_name,
    CASE WHEN table_name IS NULL THEN 'unknown_file' WHEN NOT loadable THEN 'bad_header'
        WHEN len(fields) = len(names) THEN 'loaded' ELSE 'bad_line' END AS outcome,
    CASE WHEN loadable AND len(fields) = len(names) THEN [
        if(cell IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan', 'None'), NULL,
            cell)
        FOR cell IN fields
    ] END AS cells
FROM (SELECT line_id, file_id, {{csv_fields(line_text)}} AS fields FROM export_lines)
LEFT JOIN {{export_headers}} USING (file_id)
