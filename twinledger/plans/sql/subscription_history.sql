WITH records AS (
    SELECT user_id, NULL::TIMESTAMP AS changed_at, NULL::BIGINT AS change_id,
        [plan, status, start_date, end_date] AS state
    FROM {{latest_internal_rows}}
    UNION
    SELECT user_id, changed_at, change_id, if(is_deleted, [], [plan, status, start_date, end_date])
    FROM internal_changes
), starts AS (
    SELECT * FROM records WHERE user_id IS NOT NULL
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY user_id ORDER BY changed_at NULLS FIRST, change_id)
)
SELECT user_id, count(*) FILTER (len(state) > 0) OVER in_order AS version,
    state[1] AS plan, state[2] AS status, state[3] AS start_date, state[4] AS end_date,
    changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to,
    lead(changed_at) OVER in_order IS NULL AS is_current
FROM starts
WINDOW in_order AS (PARTITION BY user_id ORDER BY changed_at NULLS FIRST, change_id)
QUALIFY len(state) > 0
