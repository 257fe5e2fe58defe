SELECT classification, count(user_id) AS user_count,
    sum(count(user_id)) OVER ()::BIGINT AS base_users,
    100.0 * user_count / nullif(base_users, 0) AS share_pct
FROM unnest([
    'missing_in_billing', 'missing_in_internal', 'duplicate_internal_record', 'status_mismatch',
    'matched'
]) AS classes (classification)
LEFT JOIN {{classify_users}} USING (classification)
GROUP BY classification
