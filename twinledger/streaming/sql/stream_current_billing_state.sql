SELECT user_id AS customer_id, plan AS plan_name, status, start_text AS current_period_start,
    end_text AS current_period_end, event_text AS canceled_at, change_id, changed_at
FROM {{last_changes}}
WHERE source = 'billing' AND NOT is_deleted
