WITH dates AS (
    SELECT DISTINCT changed_at::DATE AS snapshot_date FROM {{changes}}
), held AS (
    SELECT * FROM dates JOIN {{status_records}} ON changed_at::DATE <= snapshot_date
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_date, source, user_id ORDER BY changed_at DESC, change_id DESC
    ) = 1
), users AS (
    SELECT snapshot_date, count(*) AS systems, min(source) AS source,
        count(DISTINCT status) AS statuses
    FROM held WHERE is_live GROUP BY snapshot_date, user_id
)
SELECT snapshot_date, count(*) FILTER (systems = 2 AND statuses < 2) AS matched,
    count(*) FILTER (statuses = 2) AS status_mismatch,
    count(*) FILTER (systems = 1 AND source = 'internal') AS missing_in_billing,
    count(*) FILTER (systems = 1 AND source = 'billing') AS missing_in_internal
FROM dates LEFT JOIN users USING (snapshot_date)
GROUP BY snapshot_date
