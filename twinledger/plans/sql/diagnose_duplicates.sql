SELECT source, user_id, count(*) AS row_count,
    count(DISTINCT [plan, status, start_text, end_text, event_text]) AS distinct_rows,
    count(DISTINCT [if(source = 'internal', event_text, start_text)]) AS version_count,
    CASE WHEN distinct_rows = 1 THEN 'exact_repeat'
        WHEN distinct_rows > version_count THEN 'conflict' ELSE 'history' END AS kind
FROM {{raw_rows}}
GROUP BY source, user_id
HAVING count(user_id) > 1
