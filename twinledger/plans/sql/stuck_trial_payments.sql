WITH app AS (
    SELECT * FROM {{changes}} WHERE source = 'internal'
), payments AS (
    SELECT change_id, user_id, internal_plan AS plan, changed_at AS paid_at,
        changed_at + INTERVAL 2 HOUR AS deadline
    FROM {{changes}} JOIN plan_mapping ON plan = billing_plan
    WHERE source = 'billing' AND NOT is_deleted AND mapped_status = 'ACTIVE'
        AND internal_plan <> 'TRIAL'
)
SELECT change_id, user_id, payments.plan, paid_at, (
    SELECT min(changed_at) FROM app
    WHERE user_id = payments.user_id AND changed_at > deadline
        AND NOT is_deleted AND mapped_status = 'ACTIVE'
) AS promoted_at
FROM payments LEFT JOIN {{stage_internal_subscriptions}} AS exported USING (user_id)
WHERE 'TRIAL' = coalesce((
    SELECT if(is_deleted, 'none', ifnull(mapped_status, 'none')) FROM app
    WHERE user_id = payments.user_id AND changed_at <= deadline
    ORDER BY changed_at DESC, change_id DESC LIMIT 1
), exported.status)
