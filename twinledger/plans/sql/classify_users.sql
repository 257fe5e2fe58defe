SELECT user_id,
    CASE WHEN missing_in_billing THEN 'missing_in_billing'
        WHEN missing_in_internal THEN 'missing_in_internal'
        WHEN duplicate_internal_record THEN 'duplicate_internal_record'
        WHEN mismatched_status <> '-' THEN 'status_mismatch'
        ELSE 'matched' END AS classification,
    abs(delay_us) <= 7200000000 AS within_tolerance
FROM {{compared_users}}
