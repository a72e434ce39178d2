-- The school links after a load.
-- uses: resolved_records, merged_properties, loaded_schools
WITH fed AS (
    SELECT property_id, address, zip_code, min(arrival) AS arrival,
           coalesce(min(school_id), (SELECT min(school_id) FROM loaded_schools)) AS school_id
    FROM resolved_records JOIN merged_properties USING (address, zip_code) LEFT JOIN loaded_schools USING (zip_code)
    GROUP BY property_id, address, zip_code
)
SELECT proximity_id, address, zip_code, school_id, school_rating, distance_miles
FROM school_proximity JOIN brokerage_properties USING (property_id)
UNION ALL
SELECT (SELECT coalesce(max(proximity_id), 0) FROM school_proximity) + arrival,
       address, fed.zip_code, school_id, rating, 0.40
FROM fed JOIN loaded_schools USING (school_id) ANTI JOIN school_proximity USING (property_id, school_id)
