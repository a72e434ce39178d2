-- The closed deals whose closing agent and office exist.
-- uses: deal_amounts, listed_cities
SELECT deal_amounts.*, agent_id, concat(first_name, ' ', last_name) AS agent_name, agents.email, office_name, state_abbr
FROM deal_amounts
JOIN agents ON agent_id = closing_agent_id
JOIN offices USING (office_id)
LEFT JOIN listed_cities USING (city_name)
WHERE status = 'Closed'
