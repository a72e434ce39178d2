-- Every feed line, typed, with the first check that it fails.
-- uses: parsed_numbers, cleaned_states, cleaned_prices
WITH n AS (
    SELECT line_id,
           (max(number) FILTER (field_name = 'raw_id'))::BIGINT AS raw_id,
           (max(number) FILTER (field_name = 'bedrooms'))::INTEGER AS bedrooms,
           (max(number) FILTER (field_name = 'bathrooms'))::DECIMAL(3, 1) AS bathrooms,
           (max(number) FILTER (field_name = 'sqft'))::INTEGER AS sqft
    FROM parsed_numbers
    GROUP BY line_id
), f AS (
    SELECT line_id, delivered_on, coalesce(COLUMNS(* EXCLUDE (line_id, delivered_on)), '') FROM deal_feed
), typed AS (
    SELECT line_id, delivered_on, n.raw_id, property_address, city_name, s.state_code, zip_code, neighborhood_name,
           property_type, n.bedrooms, n.bathrooms, n.sqft, p.asking_price, p.agreed_price,
           CASE WHEN regexp_full_match(f.transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     AND f.transaction_date NOT LIKE '0000%'
                THEN try_cast(f.transaction_date AS DATE) END AS transaction_date,
           status, agent_full_name, agent_email, agent_phone, office_name,
           client_full_name, client_email, client_phone, client_type, service_type
    FROM f JOIN n USING (line_id) JOIN cleaned_states s USING (line_id) JOIN cleaned_prices p USING (line_id)
)
SELECT *,
       CASE WHEN raw_id IS NULL THEN 'raw_id'
            WHEN bedrooms IS NULL THEN 'bedrooms'
            WHEN bathrooms IS NULL THEN 'bathrooms'
            WHEN sqft IS NULL THEN 'sqft'
            WHEN asking_price IS NULL OR agreed_price IS NULL THEN 'price'
            WHEN transaction_date IS NULL THEN 'date'
            WHEN length(property_address) > 255
                 OR length(zip_code) > 20
                 OR greatest(length(city_name), length(neighborhood_name)) > 100
                 OR greatest(length(agent_full_name), length(agent_email), length(office_name),
                             length(client_full_name), length(client_email)) > 150
                 OR greatest(length(property_type), length(status), length(agent_phone), length(client_phone),
                             length(client_type), length(service_type)) > 50 THEN 'length'
       END AS reason
FROM typed
