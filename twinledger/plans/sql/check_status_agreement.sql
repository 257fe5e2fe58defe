SELECT user_id AS internal_user_id, internal_status, user_id AS billing_user_id, billing_status,
    mismatched_status
FROM {{compared_rows}}
WHERE mismatched_status <> '-'
