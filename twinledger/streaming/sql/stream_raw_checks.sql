WITH faults AS (
    SELECT source, date_trunc('hour', received_at) AS hour_start,
        user_id IS NULL AS null_id, length(user_id) > 5 AS long_id,
        NOT ifnull(list_contains(plans.accepted, plan), false) AS bad_plan,
        NOT ifnull(list_contains(statuses.accepted, status), false) AS bad_status,
        list_bool_or([
            spelt IS NOT NULL AND {{readable_time(spelt)}} IS NULL
            FOR spelt IN [start_text, end_text, event_text]
        ]) AS bad_time
    FROM {{changes}}
    JOIN (FROM {{raw_columns}} WHERE place = 2) AS plans USING (source)
    JOIN (FROM {{raw_columns}} WHERE place = 3) AS statuses USING (source)
)
SELECT source, hour_start, count(*) AS changes, count(*) FILTER (null_id) AS null_ids,
    count(*) FILTER (long_id) AS long_ids, count(*) FILTER (bad_plan) AS bad_plans,
    count(*) FILTER (bad_status) AS bad_statuses, count(*) FILTER (bad_time) AS bad_times,
    count(*) FILTER (null_id OR long_id OR bad_plan OR bad_status OR bad_time) AS failed_changes
FROM faults
GROUP BY source, hour_start
