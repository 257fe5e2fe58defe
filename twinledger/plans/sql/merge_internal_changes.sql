SELECT user_id, plan, status, start_date, end_date, last_updated_timestamp, change_id
FROM {{after_changes(stage_internal_subscriptions)}}
LEFT JOIN (SELECT user_id, change_id FROM {{last_changes}} WHERE source = 'internal')
    USING (user_id)
WHERE user_id IS NOT NULL
