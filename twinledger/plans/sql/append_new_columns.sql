SELECT * FROM internal_subscriptions
UNION ALL BY NAME
SELECT DISTINCT * EXCLUDE (changed_at, received_at, is_deleted)
FROM internal_changes WHERE NOT is_deleted
