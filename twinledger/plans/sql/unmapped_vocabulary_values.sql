SELECT source, field, raw_value, count(*) AS row_count, count(DISTINCT user_id) AS user_count
FROM {{unmapped_cells}}
GROUP BY ALL
