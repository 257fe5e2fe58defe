SELECT user_id, plan, mapped_status AS status, start_date,
    ifnull(end_date, '9999-12-31') AS end_date,
    {{readable_time(last_updated)}} - INTERVAL 8 HOUR AS last_updated_timestamp,
    user_id IS NOT NULL AND row_count > 1 AS is_duplicated,
    user_id AS dw_source_id, false AS dw_is_deleted
FROM {{ranked_internal}} LEFT JOIN status_mapping ON status = original_status
WHERE version_rank = 1
