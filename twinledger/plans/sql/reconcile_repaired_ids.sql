WITH repaired AS (
    SELECT billed.* REPLACE (coalesce(user_id, billed.customer_id) AS customer_id)
    FROM billing_subscriptions AS billed LEFT JOIN {{repair_mangled_ids}} USING (customer_id)
)
SELECT * FROM (WITH billing_subscriptions AS (FROM repaired) FROM {{reconcile_one_row_per_user}})
