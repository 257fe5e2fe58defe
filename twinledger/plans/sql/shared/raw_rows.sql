-- The rows of both exports under common column names.
SELECT 'internal' AS source, user_id, plan, status,
    start_date AS start_text, end_date AS end_text, last_updated AS event_text
FROM internal_subscriptions
UNION ALL
SELECT 'billing', customer_id, plan_name, status,
    current_period_start, current_period_end, canceled_at
FROM billing_subscriptions
