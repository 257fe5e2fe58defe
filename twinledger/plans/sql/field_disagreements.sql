SELECT * FROM (
    SELECT user_id, unnest(['plan', 'status', 'cancel_date']) AS field,
        unnest([internal_plan, internal_status, {{readable_time(end_date)}}::DATE::VARCHAR])
            AS internal_value,
        unnest([billing_plan, billing_status,
            (canceled_at_timestamp + INTERVAL 8 HOUR)::DATE::VARCHAR])
            AS billing_value
    FROM {{compared_users}}
)
WHERE internal_value <> billing_value
