SELECT user_id, dq_issue, category, if(count(*) = 2, 'open', min(alone)) AS change
FROM (
    SELECT *, 'resolved' AS alone FROM {{categorize_user_issues}}
    UNION ALL
    SELECT *, 'new' FROM {{after_changes(categorize_user_issues)}}
)
WHERE user_id IS NOT NULL
GROUP BY user_id, dq_issue, category
