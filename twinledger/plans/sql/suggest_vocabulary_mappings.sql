WITH tallies AS (
    SELECT source, field, raw_value, vote, count(vote) AS votes
    FROM (
        SELECT source, field, raw_value, CASE source || ' ' || field
            WHEN 'internal plan' THEN billing_plan
            WHEN 'internal status' THEN billing_status
            WHEN 'billing status' THEN internal_status
            ELSE if(internal_plan IN (SELECT internal_plan FROM plan_mapping), internal_plan, NULL)
        END AS vote
        FROM (SELECT DISTINCT * FROM {{unmapped_cells}}) LEFT JOIN {{compared_users}}
            USING (user_id)
    )
    GROUP BY ALL
)
SELECT source, field, raw_value, first(vote ORDER BY votes DESC, vote) AS suggestion,
    max(votes) AS support, sum(votes)::BIGINT AS voters, support / nullif(voters, 0) AS confidence
FROM tallies
GROUP BY source, field, raw_value
