SELECT user_id, if(action = 'inserted', billing_plan, internal_plan) AS plan,
    if(action = 'unchanged', internal_status, billing_status) AS status,
    if(action = 'inserted', (payment_timestamp + INTERVAL 8 HOUR)::DATE::VARCHAR, start_date)
        AS start_date,
    if(action = 'unchanged', end_date, (canceled_at_timestamp + INTERVAL 8 HOUR)::DATE::VARCHAR)
        AS end_date,
    action, internal_status AS previous_status
FROM (
    SELECT *, CASE WHEN missing_in_internal THEN 'inserted'
        WHEN mismatched_status <> '-' THEN 'updated' ELSE 'unchanged' END AS action
    FROM {{compared_users}}
)
