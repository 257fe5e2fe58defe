SELECT * FROM {{categorize_user_issues}} WHERE contains(dq_issue, '_values_')
