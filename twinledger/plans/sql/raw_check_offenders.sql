SELECT table_name, column_name, check_name, cell AS value, row_count
FROM (
    SELECT *, unnest([
        if(cell IS NULL, 'not_null', NULL),
        if(place = 1 AND cell IS NOT NULL AND row_count > 1, 'unique', NULL),
        if(NOT list_contains(accepted, cell), 'accepted_values', NULL),
        if(length(cell) > longest, 'length', NULL)
    ]) AS check_name
    FROM (
        SELECT table_name, column_name, place, accepted, longest, cell, count(*) AS row_count
        FROM {{raw_cells}} GROUP BY ALL
    )
)
WHERE check_name IS NOT NULL
