SELECT activation_speed, activation_timeliness, count(*) AS user_count,
    100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM {{compared_users}}
GROUP BY 1, 2
