SELECT user_id, activation_timestamp, payment_timestamp, ifnull(delay_us, 0) AS start_date_diff_us,
    activation_speed, activation_timeliness
FROM {{compared_rows}}
