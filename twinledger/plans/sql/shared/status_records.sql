-- Every status that a system has held for a user, the exported one first.
SELECT source, user_id, changed_at, change_id, NOT is_deleted AS is_live,
    if(is_deleted, NULL, mapped_status) AS status
FROM {{changes}} WHERE user_id IS NOT NULL
UNION ALL
SELECT unnest(['internal', 'billing']), user_id, TIMESTAMP '0001-01-01', 0,
    unnest([NOT missing_in_internal, NOT missing_in_billing]),
    unnest([internal_status, billing_status])
FROM {{compared_users}}
