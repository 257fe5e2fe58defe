SELECT source, user_id, count(*) AS row_count,
    if(count(*) > 1, 'Duplicate', 'Unique') AS duplicate_record, count(user_id) > 1 AS is_duplicated
FROM {{raw_rows}}
GROUP BY source, user_id
