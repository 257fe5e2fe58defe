SELECT user_id, version_rank, plan, status, start_date, end_date, last_updated,
    [plan, status, start_date, end_date, last_updated] IS NOT DISTINCT FROM
        first_value([plan, status, start_date, end_date, last_updated]) OVER ranks AS same_as_kept,
    status IS DISTINCT FROM first_value(status) OVER ranks AS status_differs
FROM {{ranked_internal}}
WINDOW ranks AS (PARTITION BY user_id ORDER BY version_rank)
QUALIFY version_rank > 1
