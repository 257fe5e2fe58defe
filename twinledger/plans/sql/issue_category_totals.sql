SELECT category, sum(issues)::BIGINT AS occurrences, count(user_id) AS user_count,
    count(user_id) FILTER (issues >= 2) AS multi_issue_users,
    100.0 * count(user_id) / (SELECT nullif(count(DISTINCT user_id), 0) FROM {{raw_rows}})
        AS share_pct
FROM (SELECT category, user_id, count(*) AS issues FROM {{categorize_user_issues}} GROUP BY ALL)
GROUP BY category
