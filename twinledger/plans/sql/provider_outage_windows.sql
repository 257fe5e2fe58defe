SELECT silent_from, silent_until, count(*) FILTER (source = 'internal') AS app_changes,
    count(*) FILTER (source = 'billing') AS delayed_billing_changes,
    count(DISTINCT user_id) FILTER (source = 'billing') AS delayed_customers
FROM (
    SELECT lag(received_at) OVER (ORDER BY received_at) AS silent_from, received_at AS silent_until
    FROM billing_changes
    QUALIFY silent_until > silent_from + INTERVAL 2 HOUR
)
JOIN {{changes}} ON changed_at > silent_from AND changed_at < silent_until
GROUP BY silent_from, silent_until
HAVING app_changes > 0
