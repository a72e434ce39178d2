-- Feed values that are too long or too large.
-- uses: parsed_numbers
WITH texts AS (
    UNPIVOT deal_feed ON COLUMNS(* EXCLUDE (line_id, delivered_on)) INTO NAME field_name VALUE raw
)
SELECT line_id, field_name, 'too_long' AS problem, length(raw)::INTEGER AS value_length
FROM texts
WHERE length(raw) > CASE
    WHEN field_name = 'property_address' THEN 255
    WHEN field_name = 'zip_code' THEN 20
    WHEN field_name IN ('city_name', 'neighborhood_name') THEN 100
    WHEN field_name IN ('agent_full_name', 'agent_email', 'office_name', 'client_full_name', 'client_email') THEN 150
    WHEN field_name IN ('property_type', 'status', 'agent_phone', 'client_phone', 'client_type', 'service_type') THEN 50
END
UNION ALL
SELECT line_id, field_name, 'overflow', length(raw)::INTEGER FROM parsed_numbers WHERE well_formed AND number IS NULL
