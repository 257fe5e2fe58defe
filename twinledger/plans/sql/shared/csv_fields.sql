-- The unquoted fields of a line, or null if it is no CSV record.
CASE WHEN regexp_full_match($1 || ',', '(("([^"]|"")*"|[^",]*),)+') THEN list_transform(
    regexp_extract_all($1 || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
    lambda field: CASE WHEN field LIKE '"%'
        THEN replace(substr(field, 2, length(field) - 2), '""', '"') ELSE field END
) END
