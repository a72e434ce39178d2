-- Bad lines, silent defaults and unlisted codes per delivery.
-- uses: checked_lines, cleaned_states, listed_cities, commission_rates
SELECT delivered_on, count(*) AS line_count, count(reason) AS bad_lines,
       count(*) FILTER (reason IS NULL AND defaulted) AS defaulted_states,
       count(*) FILTER (reason IS NULL AND asking_price = 0) AS zero_asking,
       count(*) FILTER (reason IS NULL AND status = 'Closed' AND agreed_price = 0) AS closed_without_price,
       count(*) FILTER (reason IS NULL AND (
           state_abbr IS NULL OR rate IS NULL
           OR property_type NOT IN ('Condo', 'Co-op', 'Single Family', 'Townhouse', 'Multi-Family')
       )) AS unlisted_codes
FROM checked_lines
JOIN cleaned_states USING (line_id)
LEFT JOIN listed_cities USING (city_name)
LEFT JOIN commission_rates ON service_name = service_type
GROUP BY delivered_on
