WITH orphans AS (
    SELECT status, user_id, regexp_replace(
        translate({{stripped(user_id)}}, 'abcdefghijklmnopqrstuvwxyz',
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
        '\ACUS_', ''
    ) AS canonical_id
    FROM {{check_subscriber_existence}}
), owners AS (
    SELECT canonical_id, min(user_id) AS user_id FROM orphans
    WHERE status = 'missing_from_billing' AND canonical_id <> ''
    GROUP BY canonical_id HAVING count(*) = 1
)
SELECT orphans.user_id AS customer_id, owners.user_id, canonical_id
FROM orphans JOIN owners USING (canonical_id)
WHERE status = 'missing_from_internal'
