SELECT user_id, plan, status, start_date, end_date, last_updated
FROM {{ranked_internal}}
WHERE version_rank = 1
