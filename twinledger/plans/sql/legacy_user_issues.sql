SELECT * FROM {{categorize_user_issues}} WHERE dq_issue <> 'status_mismatch'
UNION
SELECT user_id, category, dq_issue, dq_issue_risk_level
FROM (SELECT user_id, 'status_mismatch' AS dq_issue FROM {{compared_rows}}
    WHERE mismatched_status = '-')
JOIN user_dq_issue_category USING (dq_issue)
