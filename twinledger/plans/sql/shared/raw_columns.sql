-- The columns of both exports, with the length and the values agreed for each.
SELECT *, source || '_subscriptions' AS table_name
FROM (VALUES
    ('internal', 1, 'user_id', 5, NULL),
    ('internal', 2, 'plan', NULL, ['PRO_ANNUAL', 'PRO_MONTHLY', 'TRIAL', 'BASIC_MONTHLY']),
    ('internal', 3, 'status', NULL, ['active', 'trial', 'canceled']),
    ('internal', 4, 'start_date', 10, NULL),
    ('internal', 5, 'end_date', 10, NULL),
    ('internal', 6, 'last_updated', NULL, NULL),
    ('billing', 1, 'customer_id', 5, NULL),
    ('billing', 2, 'plan_name', NULL, ['Pro Annual', 'Pro Monthly', 'Trial', 'Basic Monthly']),
    ('billing', 3, 'status', NULL, ['active', 'past_due', 'canceled']),
    ('billing', 4, 'current_period_start', 19, NULL),
    ('billing', 5, 'current_period_end', 19, NULL),
    ('billing', 6, 'canceled_at', NULL, NULL)
) AS agreed (source, place, column_name, longest, accepted)
