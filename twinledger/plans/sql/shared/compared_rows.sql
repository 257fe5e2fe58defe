-- The staged systems side by side, before fillers take the place of nulls.
WITH periods AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id
        ORDER BY current_period_start_timestamp DESC NULLS LAST,
            current_period_end_timestamp DESC NULLS LAST, canceled_at_timestamp DESC,
            status DESC NULLS LAST, plan DESC NULLS LAST
    ) AS period_rank
    FROM {{stage_billing_subscriptions}}
), pairs AS (
    SELECT coalesce(app.user_id, paid.user_id) AS user_id, coalesce(app.plan, paid.plan) AS plan,
        coalesce(period_rank, 1) AS period_rank,
        app.plan AS internal_plan, app.status AS internal_status,
        app.start_date, app.end_date, app.last_updated_timestamp,
        paid.plan AS billing_plan, paid.status AS billing_status,
        paid.current_period_start_timestamp AS payment_timestamp,
        paid.current_period_end_timestamp, paid.canceled_at_timestamp,
        if(app.end_date = '9999-12-31', app.last_updated_timestamp,
            {{readable_time(app.start_date)}} - INTERVAL 8 HOUR) AS activation_timestamp,
        paid.user_id IS NOT NULL AND app.user_id IS NULL AS missing_in_internal,
        paid.user_id IS NULL AND app.user_id IS NOT NULL AS missing_in_billing,
        coalesce(app.is_duplicated, false) AS duplicate_internal_record,
        coalesce(paid.is_duplicated, false) AS duplicate_billing_record
    FROM {{stage_internal_subscriptions}} AS app
    FULL JOIN periods AS paid ON app.user_id = paid.user_id
)
SELECT *, epoch_us(activation_timestamp) - epoch_us(payment_timestamp) AS delay_us,
    if(internal_status <> billing_status, concat_ws('_', internal_status, billing_status), '-')
        AS mismatched_status,
    CASE WHEN delay_us IS NULL THEN '-' WHEN delay_us < 0 THEN 'late_payment'
        ELSE if(date_diff('day', payment_timestamp::DATE, activation_timestamp::DATE) = 0,
            'same_day_activate', 'cross_day_activate') END AS activation_speed,
    CASE abs(delay_us) > 7200000000 WHEN true THEN 'late_activation'
        WHEN false THEN 'reasonable_timeline' ELSE '-' END AS activation_timeliness
FROM pairs
