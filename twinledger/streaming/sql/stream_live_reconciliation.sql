WITH records AS (FROM {{last_changes}} WHERE NOT is_deleted)
SELECT user_id, app.change_id AS internal_change_id, paid.change_id AS billing_change_id,
    app.mapped_status AS internal_status, paid.mapped_status AS billing_status,
    CASE WHEN paid.change_id IS NULL THEN 'missing_in_billing'
        WHEN app.change_id IS NULL THEN 'missing_in_internal'
        WHEN app.mapped_status <> paid.mapped_status THEN 'status_mismatch'
        ELSE 'matched' END AS state
FROM (FROM records WHERE source = 'internal') AS app
FULL JOIN (FROM records WHERE source = 'billing') AS paid USING (user_id)
