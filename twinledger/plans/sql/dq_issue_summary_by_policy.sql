WITH standard AS {{categorize_user_issues}}, raised AS (
    SELECT 'standard' AS policy, user_id, dq_issue FROM standard
    UNION SELECT 'inverted_status', user_id, dq_issue FROM {{legacy_user_issues}}
    UNION SELECT 'outside_tolerance', user_id, dq_issue FROM standard
        WHERE dq_issue <> 'timestamp_difference'
    UNION SELECT 'outside_tolerance', user_id, 'timestamp_difference' FROM {{compared_rows}}
        WHERE activation_timeliness = 'late_activation'
)
SELECT policy, category, dq_issue, count(raised.policy) AS user_count
FROM (
    SELECT *, unnest(['standard', 'inverted_status', 'outside_tolerance']) AS policy
    FROM user_dq_issue_category
)
LEFT JOIN raised USING (policy, dq_issue)
GROUP BY 1, 2, 3
