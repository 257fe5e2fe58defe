WITH issues AS (
    SELECT user_id, dq_issue, count(*) OVER (PARTITION BY dq_issue) AS users
    FROM {{categorize_user_issues}} WHERE user_id IS NOT NULL
)
SELECT a.dq_issue AS issue_a, b.dq_issue AS issue_b, count(*) AS both_users,
    a.users AS a_users, b.users AS b_users, count(*) / (a.users + b.users - count(*)) AS jaccard
FROM issues AS a JOIN issues AS b ON a.user_id = b.user_id AND a.dq_issue < b.dq_issue
GROUP BY a.dq_issue, b.dq_issue, a.users, b.users
