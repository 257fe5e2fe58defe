-- A comparison in the form of the reconciled table.
SELECT user_id, plan,
    ifnull(internal_status, '-') AS internal_status, ifnull(billing_status, '-') AS billing_status,
    mismatched_status,
    ifnull('CANCELED' IN (internal_status, billing_status), false) AS is_canceled_subscription,
    ifnull(start_date, '0001-01-01') AS internal_start_date,
    ifnull(end_date, '0001-01-01') AS internal_end_date,
    ifnull(payment_timestamp, no_time) AS billing_current_period_start_timestamp,
    ifnull(current_period_end_timestamp, no_time) AS billing_current_period_end_timestamp,
    ifnull(last_updated_timestamp, no_time) AS internal_last_updated_timestamp,
    ifnull(canceled_at_timestamp, no_time) AS billing_canceled_at_timestamp,
    ifnull(delay_us, 0) AS start_date_diff_us, activation_speed, activation_timeliness,
    missing_in_internal, missing_in_billing, duplicate_internal_record, duplicate_billing_record
FROM (SELECT *, TIMESTAMP '0001-01-01' AS no_time FROM {{$1}})
