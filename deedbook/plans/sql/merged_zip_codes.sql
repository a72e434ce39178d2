-- Each ZIP with its city.
-- uses: staged_rows, known_cities
SELECT zip_code, first(city_name ORDER BY origin, id) AS city_name
FROM (
    SELECT zip_code, city_name, 1 AS origin, property_id AS id FROM brokerage_properties
    UNION ALL SELECT zip_code, city_name, 2, office_id FROM offices
    UNION ALL SELECT zip_code, city_name, 3, raw_id FROM staged_rows JOIN known_cities USING (city_name)
)
GROUP BY zip_code
