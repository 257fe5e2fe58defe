SELECT plan_group, len(delays) AS user_count, delays[1] AS min_us,
    delays[(len(delays) * 50 + 99) // 100] AS p50_us,
    delays[(len(delays) * 90 + 99) // 100] AS p90_us,
    delays[(len(delays) * 99 + 99) // 100] AS p99_us, delays[-1] AS max_us
FROM (
    SELECT plan_group, list(delay_us ORDER BY delay_us) AS delays
    FROM {{compared_users}} WHERE delay_us IS NOT NULL GROUP BY plan_group
)
