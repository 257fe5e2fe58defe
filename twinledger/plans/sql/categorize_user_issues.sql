WITH spellings AS (
    SELECT coalesce(user_id, customer_id) AS user_id,
        ifnull(user_id = customer_id, false) AS is_paired,
        plan <> plan_name AS plan_differs, app.status <> paid.status AS status_differs
    FROM {{latest_internal_rows}} AS app
    FULL JOIN billing_subscriptions AS paid ON user_id = customer_id
), raised AS (
    SELECT user_id, unnest([
        if(missing_in_billing, 'missing_in_billing', NULL),
        if(missing_in_internal, 'missing_in_internal', NULL),
        if(duplicate_billing_record, 'duplicate_in_billing', NULL),
        if(duplicate_internal_record, 'duplicate_in_internal', NULL),
        if(mismatched_status <> '-', 'status_mismatch', NULL)
    ]) AS dq_issue
    FROM {{compared_rows}}
    UNION SELECT user_id, 'timestamp_difference' FROM {{check_activation_timing}}
    UNION SELECT user_id, 'null_values_in_' || source FROM {{raw_rows}}
        WHERE if(source = 'internal', end_text, event_text) IS NULL
    UNION SELECT user_id, 'plan_values_misaligned' FROM spellings
        WHERE plan_differs OR NOT is_paired
    UNION SELECT user_id, 'status_values_misaligned' FROM spellings
        WHERE status_differs OR NOT is_paired
)
SELECT user_id, category, dq_issue, dq_issue_risk_level
FROM raised JOIN user_dq_issue_category USING (dq_issue)
