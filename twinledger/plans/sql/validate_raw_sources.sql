WITH tallies AS (
    SELECT table_name, column_name,
        sum(copies) FILTER (cell IS NULL) AS nulls,
        count(cell) FILTER (copies > 1) AS repeated,
        count(cell) FILTER (NOT list_contains(accepted, cell)) AS unaccepted,
        sum(copies) FILTER (length(cell) > longest) AS too_long
    FROM (
        SELECT table_name, column_name, accepted, longest, cell, count(*) AS copies
        FROM {{raw_cells}} GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT table_name, column_name, check_name, coalesce(tally, 0)::BIGINT AS failures,
    failures = 0 AS passed
FROM (
    SELECT table_name, column_name,
        unnest(['not_null', 'unique', 'accepted_values', 'length']) AS check_name,
        unnest([true, place = 1, accepted IS NOT NULL, longest IS NOT NULL]) AS is_declared,
        unnest([tallies.nulls, repeated, unaccepted, too_long]) AS tally
    FROM {{raw_columns}} LEFT JOIN tallies USING (table_name, column_name)
)
WHERE is_declared
