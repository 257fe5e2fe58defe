SELECT source, window_start, count(*) AS changes,
    count(*) FILTER (lag_us > 7200000000) AS late_changes,
    count(*) FILTER (lag_us < 0) AS skewed_changes, max(lag_us) AS max_lag_us
FROM (
    SELECT source, epoch_us(received_at) - epoch_us(changed_at) AS lag_us,
        date_trunc('hour', changed_at) - to_hours(unnest(range(6))) AS window_start
    FROM {{changes}}
)
GROUP BY source, window_start
