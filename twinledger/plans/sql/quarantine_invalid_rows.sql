SELECT source, user_id, plan, status, start_text, end_text, event_text,
    list_sort(list(column_name || ':' || check_name)) AS reasons
FROM (
    SELECT *, unnest([
        if(cell IS NULL AND column_name NOT IN ('end_date', 'canceled_at'), 'not_null', NULL),
        if(NOT list_contains(accepted, cell), 'accepted_values', NULL),
        if(length(cell) > longest, 'length', NULL),
        if(place > 3 AND cell IS NOT NULL AND {{readable_time(cell)}} IS NULL, 'readable', NULL)
    ]) AS check_name
    FROM {{raw_cells}}
)
WHERE check_name IS NOT NULL
GROUP BY row_id, source, user_id, plan, status, start_text, end_text, event_text
