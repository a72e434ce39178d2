-- The homes after a load.
-- uses: resolved_records, merged_neighborhoods
WITH fed AS (
    SELECT address, zip_code, arg_min(r, raw_id) AS head, arg_max(sqft, raw_id) AS last_sqft
    FROM resolved_records r
    GROUP BY ALL
), used AS (
    SELECT property_id AS id FROM brokerage_properties
    UNION ALL SELECT property_id FROM listings
    UNION ALL SELECT property_id FROM school_proximity
)
SELECT property_id, address, zip_code, neighborhood_name, city_name, property_type, bedrooms, bathrooms,
       coalesce(last_sqft, sqft) AS sqft
FROM brokerage_properties LEFT JOIN fed USING (address, zip_code)
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM used) + head.arrival, address, zip_code, head.neighborhood_name,
       (SELECT first(n.city_name ORDER BY n.city_name <> head.city_name, n.city_name)
        FROM merged_neighborhoods n
        WHERE n.neighborhood_name = head.neighborhood_name),
       head.property_type, head.bedrooms, head.bathrooms, last_sqft
FROM fed ANTI JOIN brokerage_properties USING (address, zip_code)
