-- Another definition, over the exports as they would be after all changes.
WITH current_rows AS (
    SELECT * FROM {{raw_rows}} ANTI JOIN {{last_changes}} USING (source, user_id)
    UNION ALL
    SELECT source, user_id, plan, status, start_text, end_text, event_text
    FROM {{last_changes}} WHERE NOT is_deleted
)
SELECT * FROM (
    WITH internal_subscriptions (user_id, plan, status, start_date, end_date, last_updated) AS (
        SELECT * EXCLUDE (source) FROM current_rows WHERE source = 'internal'
    ), billing_subscriptions (
        customer_id, plan_name, status, current_period_start, current_period_end, canceled_at
    ) AS (
        SELECT * EXCLUDE (source) FROM current_rows WHERE source = 'billing'
    )
    SELECT * FROM {{$1}}
)
