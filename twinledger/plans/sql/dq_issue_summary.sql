SELECT category, dq_issue, dq_issue_risk_level, count(*) AS user_count,
    row_number() OVER (ORDER BY category, count(*) DESC, dq_issue)::INTEGER AS report_position
FROM {{categorize_user_issues}}
GROUP BY 1, 2, 3
