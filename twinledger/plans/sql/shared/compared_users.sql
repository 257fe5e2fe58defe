-- Each identified user beside their latest billing period.
SELECT *, if(plan IN (SELECT internal_plan FROM plan_mapping), plan, 'OTHER') AS plan_group
FROM {{compared_rows}}
WHERE user_id IS NOT NULL AND period_rank = 1
