SELECT activation_speed AS utc_speed,
    CASE WHEN activation_speed IN ('-', 'late_payment') THEN activation_speed
        WHEN (activation_timestamp + INTERVAL 8 HOUR)::DATE
            = (payment_timestamp + INTERVAL 8 HOUR)::DATE THEN 'same_day_activate'
        ELSE 'cross_day_activate' END AS local_speed,
    count(*) AS row_count, count(DISTINCT user_id) AS user_count
FROM {{compared_rows}}
GROUP BY 1, 2
