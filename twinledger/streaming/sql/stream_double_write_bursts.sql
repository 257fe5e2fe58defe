WITH writes AS (
    SELECT change_id, user_id, changed_at, [user_id, plan, status, start_text, end_text] AS record,
        changed_at > lag(changed_at) OVER (PARTITION BY record ORDER BY changed_at)
            + INTERVAL 10 SECOND AS follows_pause
    FROM {{changes}} WHERE source = 'internal' AND NOT is_deleted AND user_id IS NOT NULL
)
SELECT min(change_id) AS first_change_id, user_id, min(changed_at) AS first_at,
    max(changed_at) AS last_at, count(*) AS writes
FROM (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY record ORDER BY changed_at)
        AS burst
    FROM writes
)
GROUP BY user_id, record, burst
HAVING count(*) > 1
