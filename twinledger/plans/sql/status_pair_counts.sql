SELECT internal_status, billing_status, mismatched_status,
    count(DISTINCT internal_user_id) AS user_count, count(*) AS row_count
FROM {{check_status_agreement}}
GROUP BY ALL
