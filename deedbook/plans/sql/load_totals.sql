-- Control totals over the rows that a load can reach, which leaves out those whose parent is missing.
-- uses: staged_rows, merged_zip_codes, merged_neighborhoods, merged_offices, loaded_schools, merged_agents
-- uses: merged_clients, loaded_assignments, merged_properties, loaded_features, merged_school_links, merged_listings
-- uses: loaded_appointments, merged_open_houses, merged_sign_ins, merged_deals, loaded_participants
-- uses: merged_revenues, merged_expenses
SELECT 'staging' AS stage, 'staging_raw_data' AS table_name, count(*) AS row_count, NULL AS amount_total
FROM staged_rows
UNION ALL SELECT 'lookups', unnest(['states', 'service_types']), 3, NULL
UNION ALL SELECT 'lookups', unnest(['cities', 'property_types', 'expense_categories', 'school_districts']), 5, NULL
UNION ALL SELECT 'places', 'zip_codes', count(*), NULL FROM merged_zip_codes
UNION ALL SELECT 'places', 'neighborhoods', count(*), NULL FROM merged_neighborhoods
UNION ALL SELECT 'places', 'offices', count(*), NULL FROM merged_offices
UNION ALL SELECT 'places', 'schools', count(*), NULL FROM loaded_schools
UNION ALL SELECT 'people', 'agents', count(*), NULL FROM merged_agents
UNION ALL SELECT 'people', 'clients', count(*), NULL FROM merged_clients
UNION ALL SELECT 'people', 'client_agent_assignments', count(*), NULL FROM loaded_assignments
UNION ALL SELECT 'facts', 'properties', count(*), NULL FROM merged_properties
UNION ALL SELECT 'facts', 'property_features', count(*), NULL FROM loaded_features
UNION ALL SELECT 'facts', 'property_school_proximity', count(*), NULL FROM merged_school_links
UNION ALL SELECT 'facts', 'listings', count(*), coalesce(sum(asking_price), 0) FROM merged_listings
UNION ALL SELECT 'facts', 'appointments', count(*), NULL FROM loaded_appointments
UNION ALL SELECT 'facts', 'open_houses', count(*), NULL FROM merged_open_houses
UNION ALL SELECT 'facts', 'open_house_attendees', count(*), NULL FROM merged_sign_ins
UNION ALL SELECT 'facts', 'transactions', count(*), coalesce(sum(agreed_price), 0) FROM merged_deals
UNION ALL SELECT 'facts', 'transaction_participants', count(*), NULL FROM loaded_participants
UNION ALL SELECT 'facts', 'revenues', count(*), coalesce(sum(amount), 0) FROM merged_revenues
UNION ALL SELECT 'facts', 'expenses', count(*), coalesce(sum(amount), 0) FROM merged_expenses
