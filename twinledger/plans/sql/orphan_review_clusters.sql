WITH RECURSIVE links AS {{orphan_match_candidates}}, reach (user_id, reached) AS (
    SELECT user_id, user_id FROM links
    UNION
    SELECT reach.user_id, far.user_id
    FROM reach JOIN links AS near ON near.user_id = reached JOIN links AS far USING (customer_id)
), members AS (
    SELECT DISTINCT unnest(['internal', 'billing']) AS source,
        unnest([user_id, customer_id]) AS member_id, cluster_id
    FROM links JOIN (SELECT user_id, min(reached) AS cluster_id FROM reach GROUP BY ALL)
        USING (user_id)
)
SELECT *, count(*) FILTER (source = 'internal') OVER (PARTITION BY cluster_id) AS internal_members,
    count(*) FILTER (source = 'billing') OVER (PARTITION BY cluster_id) AS billing_members
FROM members
