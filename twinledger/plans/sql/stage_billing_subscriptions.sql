SELECT customer_id AS user_id, internal_plan AS plan, mapped_status AS status,
    {{readable_time(current_period_start)}} - INTERVAL 8 HOUR AS current_period_start_timestamp,
    {{readable_time(current_period_end)}} - INTERVAL 8 HOUR AS current_period_end_timestamp,
    ifnull({{readable_time(canceled_at)}}, TIMESTAMP '9999-12-31') - INTERVAL 8 HOUR
        AS canceled_at_timestamp,
    count(customer_id) OVER (PARTITION BY customer_id) > 1 AS is_duplicated,
    customer_id AS dw_source_id, false AS dw_is_deleted
FROM billing_subscriptions
LEFT JOIN plan_mapping ON plan_name = billing_plan
LEFT JOIN status_mapping ON status = original_status
