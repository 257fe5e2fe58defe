-- Every cell of both exports, beside its row and the rules of its column.
SELECT *, [user_id, plan, status, start_text, end_text, event_text][place] AS cell
FROM (SELECT row_number() OVER () AS row_id, * FROM {{raw_rows}})
JOIN {{raw_columns}} USING (source)
