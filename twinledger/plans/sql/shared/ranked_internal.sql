-- The app's raw rows, numbered per user from the one that is kept.
SELECT *, count(*) OVER (PARTITION BY user_id) AS row_count,
    row_number() OVER (
        PARTITION BY user_id
        ORDER BY last_updated DESC NULLS FIRST, plan DESC NULLS FIRST, status DESC NULLS FIRST,
            start_date DESC NULLS FIRST, end_date DESC NULLS FIRST
    ) AS version_rank
FROM internal_subscriptions
