SELECT user_id, list(dq_issue ORDER BY dq_issue) AS issues, count(*) AS issue_count,
    count(*) FILTER (category = 'p1') AS p1_count, count(*) FILTER (category = 'p2') AS p2_count,
    count(*) FILTER (category = 'p3') AS p3_count, min(category) AS worst_category,
    p1_count >= 2 AS several_p1
FROM {{categorize_user_issues}}
WHERE user_id IS NOT NULL
GROUP BY user_id
