SELECT activation_date, user_count, missing_users, share * user_count AS expected_missing,
    missing_users - expected_missing > 4 * sqrt(user_count * share * (1 - share)) AS anomalous
FROM (
    SELECT (activation_timestamp + INTERVAL 8 HOUR)::DATE AS activation_date,
        count(*) AS user_count,
        count(*) FILTER (missing_in_billing) AS missing_users,
        sum(missing_users) OVER () / sum(user_count) OVER () AS share
    FROM {{compared_users}} WHERE activation_timestamp IS NOT NULL GROUP BY 1
)
