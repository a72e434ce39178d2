-- What deleting the agents who never listed or closed does.
WITH idle AS (
    SELECT agent_id FROM agents EXCEPT SELECT agent_id FROM listings EXCEPT SELECT closing_agent_id FROM deals
)
SELECT 'agents' AS table_name, agent_id AS row_id, agent_id, 'deleted' AS action FROM idle
UNION ALL SELECT 'brokerage_clients', client_id, agent_id, 'cleared'
          FROM brokerage_clients JOIN idle ON agent_id = assigned_agent_id
UNION ALL SELECT 'open_houses', open_house_id, agent_id, 'deleted' FROM open_houses JOIN idle USING (agent_id)
UNION ALL SELECT 'open_house_attendees', attendee_id, agent_id, 'deleted'
          FROM open_house_attendees JOIN open_houses USING (open_house_id) JOIN idle USING (agent_id)
