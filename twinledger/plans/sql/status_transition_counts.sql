SELECT source, from_state, to_state, count(*) AS transitions, count(DISTINCT user_id) AS user_count,
    count(*) / sum(count(*)) OVER (PARTITION BY source, from_state) AS share
FROM (
    SELECT source, user_id, if(is_deleted, 'DELETED', ifnull(mapped_status, 'UNKNOWN')) AS to_state,
        lag(to_state) OVER (PARTITION BY source, user_id ORDER BY changed_at, change_id)
            AS from_state
    FROM {{changes}} WHERE user_id IS NOT NULL
)
WHERE from_state IS NOT NULL
GROUP BY source, from_state, to_state
