-- The staged rows that fail a lookup.
-- uses: staged_rows, merged_neighborhoods, merged_zip_codes, merged_agents, merged_clients, known_types, known_services
SELECT raw_id,
       neighborhood_name NOT IN (SELECT neighborhood_name FROM merged_neighborhoods) AS no_neighborhood,
       zip_code NOT IN (SELECT zip_code FROM merged_zip_codes) AS no_zip,
       property_type NOT IN (FROM known_types) AS no_property_type,
       agent_email NOT IN (SELECT email FROM merged_agents) AS no_agent,
       client_email NOT IN (SELECT email FROM merged_clients) AS no_client,
       service_type NOT IN (SELECT service_name FROM known_services) AS no_service
FROM staged_rows
WHERE no_neighborhood OR no_zip OR no_property_type OR no_agent OR no_client OR no_service
