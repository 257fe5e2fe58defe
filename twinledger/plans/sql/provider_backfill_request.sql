SELECT user_id, plan, internal_status, {{readable_time(internal_start_date)}}::DATE AS access_from,
    least({{readable_time(internal_end_date)}}::DATE, DATE '2025-07-01') AS access_until,
    if(access_until < access_from, 0, access_until - access_from)::INTEGER AS unbilled_days
FROM {{reconcile_one_row_per_user}}
WHERE missing_in_billing
