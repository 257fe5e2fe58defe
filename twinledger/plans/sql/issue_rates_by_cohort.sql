SELECT start_month, plan_group, count(*) AS user_count,
    count(*) FILTER (is_missing) AS missing_users,
    count(*) FILTER (differs) AS mismatch_users, count(*) FILTER (is_late) AS late_users,
    100.0 * count(*) FILTER (is_missing OR differs OR is_late) / count(*) AS affected_pct
FROM (
    SELECT ifnull(strftime({{readable_time(start_date)}}, '%Y-%m'), 'unknown') AS start_month,
        plan_group, missing_in_billing OR missing_in_internal AS is_missing,
        mismatched_status <> '-' AS differs, activation_timeliness = 'late_activation' AS is_late
    FROM {{compared_users}}
)
GROUP BY CUBE (start_month, plan_group)
HAVING count(*) > 0
