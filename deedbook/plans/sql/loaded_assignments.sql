-- The services that each client uses with their agent.
-- uses: staged_rows, merged_clients, known_services
SELECT DISTINCT client_email, service_name, c.agent_email, 'Active' AS status
FROM staged_rows JOIN merged_clients c ON email = client_email JOIN known_services ON service_name = service_type
WHERE c.agent_email IS NOT NULL
