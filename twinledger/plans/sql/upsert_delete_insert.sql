-- A customer ends up with the rows of the last month that delivered any of their changes.
SELECT * EXCLUDE (is_deleted)
FROM (
    SELECT *, NULL::BIGINT AS change_id, NULL::VARCHAR AS batch_month, false AS is_deleted
    FROM billing_subscriptions
    UNION ALL BY NAME
    SELECT DISTINCT * EXCLUDE (changed_at, received_at),
        strftime(received_at, '%Y-%m') AS batch_month
    FROM billing_changes
)
QUALIFY NOT is_deleted AND (
    customer_id IS NULL
    OR batch_month IS NOT DISTINCT FROM max(batch_month) OVER (PARTITION BY customer_id)
)
