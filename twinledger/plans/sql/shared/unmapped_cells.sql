-- The plans and statuses of raw rows that the lookups do not know.
SELECT source, 'status' AS field, status AS raw_value, user_id FROM {{raw_rows}}
WHERE status IS NOT NULL AND status NOT IN (SELECT original_status FROM status_mapping)
UNION ALL
SELECT 'internal', 'plan', plan, user_id FROM internal_subscriptions
WHERE plan IS NOT NULL AND plan NOT IN (SELECT internal_plan FROM plan_mapping)
UNION ALL
SELECT 'billing', 'plan', plan_name, customer_id FROM billing_subscriptions
WHERE plan_name IS NOT NULL AND plan_name NOT IN (SELECT billing_plan FROM plan_mapping)
