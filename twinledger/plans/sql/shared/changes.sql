-- The changes of both feeds under common column names, replays once.
SELECT * EXCLUDE (original_status)
FROM (
    SELECT 'internal' AS source, change_id, user_id, plan, status, start_date AS start_text,
        end_date AS end_text, last_updated AS event_text, changed_at, received_at, is_deleted
    FROM internal_changes
    UNION
    SELECT 'billing', change_id, customer_id, plan_name, status, current_period_start,
        current_period_end, canceled_at, changed_at, received_at, is_deleted
    FROM billing_changes
)
LEFT JOIN status_mapping ON status = original_status
