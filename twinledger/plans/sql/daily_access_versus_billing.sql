WITH calendar AS (
    SELECT midnight::DATE AS day
    FROM generate_series(DATE '2024-01-01', DATE '2025-06-30', INTERVAL 1 DAY) AS days (midnight)
), access AS (
    SELECT day, user_id FROM calendar JOIN {{stage_internal_subscriptions}}
    ON day >= {{readable_time(start_date)}}::DATE AND day < {{readable_time(end_date)}}::DATE
), billed AS (
    SELECT DISTINCT day, customer_id AS user_id FROM calendar JOIN (
        SELECT customer_id, {{readable_time(current_period_start)}}::DATE AS since,
            {{readable_time(current_period_end)}}::DATE AS until,
            {{readable_time(canceled_at)}}::DATE AS canceled
        FROM billing_subscriptions
    ) ON day >= since AND day < until
    WHERE canceled IS NULL OR canceled > day
), covered AS (
    SELECT day, access.user_id AS with_access, billed.user_id AS with_bill
    FROM access FULL JOIN billed USING (day, user_id)
)
SELECT day, count(with_access) AS access_users, count(with_bill) AS billed_users,
    count(with_access) FILTER (with_bill IS NULL) AS unbilled_users,
    count(with_bill) FILTER (with_access IS NULL) AS locked_out_users
FROM calendar LEFT JOIN covered USING (day)
GROUP BY day
