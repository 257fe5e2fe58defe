SELECT source, user_id, rule, count(*) AS row_count
FROM (
    SELECT source, user_id, unnest([
        if({{readable_time(end_text)}} < {{readable_time(start_text)}}, 'end_before_start', NULL),
        if(source = 'billing' AND {{readable_time(event_text)}} < {{readable_time(start_text)}},
            'canceled_before_start', NULL),
        if(mapped_status = 'CANCELED' AND CASE source
            WHEN 'internal' THEN nullif(end_text, '9999-12-31') ELSE event_text END IS NULL,
            'canceled_without_date', NULL)
    ]) AS rule
    FROM {{raw_rows}} LEFT JOIN status_mapping ON status = original_status
)
WHERE rule IS NOT NULL
GROUP BY ALL
