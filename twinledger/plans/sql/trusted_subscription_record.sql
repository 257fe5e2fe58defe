SELECT user_id, plan, coalesce(billing_status, internal_status) AS status,
    coalesce({{readable_time(start_date)}}, payment_timestamp + INTERVAL 8 HOUR)::DATE
        AS start_date,
    coalesce(canceled_at_timestamp + INTERVAL 8 HOUR, {{readable_time(end_date)}})::DATE
        AS end_date,
    CASE WHEN internal_plan IS NOT NULL THEN 'internal'
        WHEN billing_plan IS NOT NULL THEN 'billing' END AS plan_source,
    CASE WHEN billing_status IS NOT NULL THEN 'billing'
        WHEN internal_status IS NOT NULL THEN 'internal' END AS status_source,
    missing_in_billing OR missing_in_internal OR mismatched_status <> '-' AS needs_review
FROM {{compared_users}}
