-- Each export file with its safe names, and whether it can be loaded.
SELECT *, coalesce(list_unique(names) = len(names), false) AS loadable
FROM (
    SELECT *, list_transform(raw_names, lambda raw_name: {{safe_name(raw_name)}}) AS names
    FROM (
        SELECT file_id, {{safe_name(sheet_name)}} AS table_name,
            {{csv_fields(header_text)}} AS raw_names
        FROM export_files
    )
)
