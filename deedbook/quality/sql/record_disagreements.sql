-- Attributes on which the staged records of one entity disagree.
-- uses: staged_rows
WITH cells (entity, entity_key, key_zip, raw_id, attribute, cell) AS (
    SELECT 'zip', zip_code, '', raw_id, 'city_name', city_name FROM staged_rows
    UNION ALL SELECT 'agent', agent_email, '', raw_id, unnest(['agent_full_name', 'agent_phone', 'office_name']),
                     unnest([agent_full_name, agent_phone, office_name]) FROM staged_rows
    UNION ALL SELECT 'client', client_email, '', raw_id, unnest(['client_full_name', 'client_phone', 'client_type']),
                     unnest([client_full_name, client_phone, client_type]) FROM staged_rows
    UNION ALL SELECT 'property', property_address, zip_code, raw_id,
                     unnest(['neighborhood_name', 'property_type', 'bedrooms', 'bathrooms']),
                     unnest([neighborhood_name, property_type, bedrooms::VARCHAR, printf('%.1f', bathrooms::DOUBLE)])
              FROM staged_rows
), judged AS (
    SELECT *, first(cell) OVER (PARTITION BY entity, entity_key, key_zip, attribute ORDER BY raw_id) AS head FROM cells
)
SELECT entity, entity_key, key_zip, attribute, count(*) AS record_count, count(DISTINCT cell) AS distinct_values,
       head AS first_value, count(*) FILTER (cell <> head) AS dissenting_records
FROM judged
GROUP BY ALL
HAVING distinct_values > 1
