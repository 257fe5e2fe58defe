SELECT *, epoch_us(period_start) - epoch_us(covered_until) AS break_us,
    if(break_us > 0, 'gap', 'overlap') AS kind
FROM (
    SELECT *, max(period_end) OVER (
        PARTITION BY customer_id ORDER BY period_start, period_end
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS covered_until
    FROM (
        SELECT DISTINCT customer_id, {{readable_time(current_period_start)}} AS period_start,
            {{readable_time(current_period_end)}} AS period_end
        FROM billing_subscriptions
    )
    WHERE customer_id IS NOT NULL AND period_end > period_start
)
WHERE abs(break_us) > 7200000000
