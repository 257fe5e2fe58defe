WITH offenders AS (
    SELECT 'check_subscriber_existence' AS check_name, count(*) AS failures,
        count(DISTINCT user_id) AS failing_users
    FROM {{check_subscriber_existence}}
    UNION ALL
    SELECT 'check_status_agreement', count(*), count(DISTINCT internal_user_id)
    FROM {{check_status_agreement}}
    UNION ALL
    SELECT 'check_activation_timing', count(*), count(DISTINCT user_id)
    FROM {{check_activation_timing}}
)
SELECT *, failures = 0 AS passed FROM offenders
