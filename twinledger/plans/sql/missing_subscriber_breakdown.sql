WITH users AS {{reconcile_one_row_per_user}}
SELECT if(missing_in_billing, 'missing_in_billing', 'missing_in_internal') AS missing_side, plan,
    if(missing_in_billing, internal_status, billing_status) AS status, count(*) AS user_count,
    100.0 * count(*) / (SELECT count(*) FROM users) AS share_pct
FROM users
WHERE missing_in_billing OR missing_in_internal
GROUP BY 1, 2, 3
