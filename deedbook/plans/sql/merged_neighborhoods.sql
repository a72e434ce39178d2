-- Each pair of neighborhood and city: the stored ones by name, then the new ones as they appear.
-- uses: staged_rows, known_cities
WITH pairs AS (
    SELECT neighborhood_name, city_name, count(raw_id) = count(*) AS is_new, min(raw_id) AS first_raw_id
    FROM (
        SELECT neighborhood_name, city_name, NULL AS raw_id FROM brokerage_properties
        UNION ALL SELECT neighborhood_name, city_name, raw_id FROM staged_rows JOIN known_cities USING (city_name)
    )
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY is_new, if(is_new, first_raw_id, 0), neighborhood_name, city_name)
           AS neighborhood_id,
       neighborhood_name, city_name, is_new
FROM pairs
