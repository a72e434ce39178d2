-- The tracked schools whose ZIP is loaded.
-- uses: merged_zip_codes
SELECT school_id::BIGINT AS school_id, school_name, school_id::BIGINT AS district_id, school_level,
       rating::DECIMAL(3, 1) AS rating, city_name, zip_code
FROM (VALUES (1, 'Lantern Street Elementary', 'Elementary', 9.8, 'New York', '10012'),
             (2, 'Ropewalk Middle School', 'Middle', 7.5, 'New York', '11201'),
             (3, 'Canal Basin High School', 'High', 9.6, 'Jersey City', '07302'),
             (4, 'Ferry Point High School', 'High', 8.2, 'Hoboken', '07030'),
             (5, 'Cove Meadow High School', 'High', 9.7, 'Greenwich', '06830'))
     AS tracked (school_id, school_name, school_level, rating, city_name, zip_code)
WHERE zip_code IN (SELECT zip_code FROM merged_zip_codes)
