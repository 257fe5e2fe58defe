WITH provider AS (
    SELECT * FROM {{changes}} WHERE source = 'billing'
    QUALIFY change_id = max(change_id) OVER (PARTITION BY user_id, changed_at)
)
SELECT app.change_id, app.user_id, app.changed_at AS as_of, provider.change_id AS billing_change_id,
    CASE WHEN provider.change_id IS NULL THEN exported.billing_status
        WHEN NOT provider.is_deleted THEN provider.mapped_status END AS billing_status,
    provider.received_at <= app.changed_at AS delivered
FROM (SELECT * FROM {{changes}} WHERE source = 'internal') AS app
ASOF LEFT JOIN provider ON app.user_id = provider.user_id AND app.changed_at >= provider.changed_at
LEFT JOIN {{compared_users}} AS exported ON app.user_id = exported.user_id
