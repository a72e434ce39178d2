-- The clients after a load.
-- uses: staged_rows, merged_agents
WITH added AS (
    SELECT DISTINCT ON (client_email) *
    FROM staged_rows
    WHERE agent_email IN (SELECT email FROM merged_agents) AND client_email NOT IN (SELECT email FROM brokerage_clients)
    ORDER BY raw_id
)
SELECT client_id, c.email, c.first_name, c.last_name, c.phone, client_type, agents.email AS agent_email
FROM brokerage_clients c LEFT JOIN agents ON agent_id = assigned_agent_id
UNION ALL
SELECT (SELECT coalesce(max(client_id), 0) FROM brokerage_clients) + row_number() OVER (ORDER BY raw_id), client_email,
       split_part(client_full_name, ' ', 1), split_part(client_full_name, ' ', 2),
       client_phone, client_type, agent_email
FROM added
