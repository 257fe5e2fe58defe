WITH events AS (
    FROM {{changes}} WHERE NOT is_deleted AND user_id IS NOT NULL AND mapped_status = 'ACTIVE'
)
SELECT paid.change_id, paid.user_id, paid.changed_at AS paid_at,
    app.change_id AS activation_change_id,
    epoch_us(app.changed_at) - epoch_us(paid.changed_at) AS delay_us,
    app.change_id IS NULL AS breached
FROM (FROM events WHERE source = 'billing') AS paid
LEFT JOIN (FROM events WHERE source = 'internal') AS app ON app.user_id = paid.user_id
    AND app.changed_at BETWEEN paid.changed_at - INTERVAL 2 HOUR
        AND paid.changed_at + INTERVAL 2 HOUR
QUALIFY row_number() OVER (
    PARTITION BY paid.change_id ORDER BY abs(delay_us), app.changed_at, app.change_id
) = 1
