SELECT plan_group,
    row_number() OVER (
        PARTITION BY plan_group ORDER BY p1_count DESC, p2_count DESC, p3_count DESC, user_id
    )::INTEGER AS risk_rank,
    user_id, p1_count, p2_count, p3_count
FROM {{issues_per_user}} JOIN {{compared_users}} USING (user_id)
WHERE p1_count >= 1
QUALIFY risk_rank <= 100
