SELECT change_id, user_id, internal_plan AS plan, mapped_status AS status,
    {{readable_time(start_text)}} - INTERVAL 8 HOUR AS current_period_start_timestamp,
    {{readable_time(end_text)}} - INTERVAL 8 HOUR AS current_period_end_timestamp,
    ifnull({{readable_time(event_text)}}, TIMESTAMP '9999-12-31') - INTERVAL 8 HOUR
        AS canceled_at_timestamp,
    changed_at - INTERVAL 8 HOUR AS changed_timestamp, received_at::DATE AS load_date, is_deleted
FROM {{changes}} LEFT JOIN plan_mapping ON plan = billing_plan
WHERE source = 'billing'
