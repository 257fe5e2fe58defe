SELECT tolerance_seconds,
    count(*) FILTER (abs(delay_us) <= tolerance_seconds * 1000000::BIGINT) AS within_users,
    count(*) FILTER (-delay_us > tolerance_seconds * 1000000::BIGINT) AS early_users,
    count(*) FILTER (delay_us > tolerance_seconds * 1000000::BIGINT) AS late_users,
    100.0 * within_users / nullif(count(delay_us), 0) AS within_pct
FROM unnest([0, 60, 900, 3600, 7200, 21600, 86400]) AS settings (tolerance_seconds)
LEFT JOIN {{compared_users}} ON true
GROUP BY tolerance_seconds
