-- The agents after a load.
-- uses: staged_rows, merged_offices
WITH added AS (
    SELECT DISTINCT ON (agent_email) *
    FROM staged_rows SEMI JOIN merged_offices USING (office_name) ANTI JOIN agents ON email = agent_email
    ORDER BY raw_id
), used AS (
    SELECT agent_id AS id FROM agents
    UNION ALL SELECT assigned_agent_id FROM brokerage_clients
    UNION ALL SELECT agent_id FROM listings
    UNION ALL SELECT closing_agent_id FROM deals
    UNION ALL SELECT agent_id FROM open_houses
)
SELECT agent_id, agents.email, first_name, last_name, agents.phone, office_name
FROM agents LEFT JOIN offices USING (office_id)
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM used) + row_number() OVER (ORDER BY raw_id), agent_email,
       split_part(agent_full_name, ' ', 1), split_part(agent_full_name, ' ', 2), agent_phone, office_name
FROM added
