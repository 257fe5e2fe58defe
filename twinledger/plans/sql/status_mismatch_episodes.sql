WITH settled AS (
    SELECT * FROM {{status_records}}
    QUALIFY change_id = max(change_id) OVER (PARTITION BY source, user_id, changed_at)
), instants AS (
    SELECT user_id, changed_at, app.status AS internal_status, paid.status AS billing_status,
        ifnull(app.status <> paid.status, false) AS differs
    FROM (SELECT DISTINCT user_id, changed_at FROM settled)
    ASOF LEFT JOIN (FROM settled WHERE source = 'internal') AS app USING (user_id, changed_at)
    ASOF LEFT JOIN (FROM settled WHERE source = 'billing') AS paid USING (user_id, changed_at)
), turns AS (
    SELECT * FROM instants
    QUALIFY differs <> lag(differs, 1, false) OVER (PARTITION BY user_id ORDER BY changed_at)
)
SELECT user_id, nullif(changed_at, TIMESTAMP '0001-01-01') AS started_at,
    lead(changed_at) OVER (PARTITION BY user_id ORDER BY changed_at) AS ended_at,
    internal_status, billing_status
FROM turns
QUALIFY differs AND ifnull(epoch_us(ended_at) - epoch_us(started_at) > 7200000000, true)
