-- The offices after a load.
-- uses: staged_rows, known_cities
WITH added AS (
    SELECT DISTINCT ON (office_name) *
    FROM staged_rows JOIN known_cities USING (city_name) ANTI JOIN offices USING (office_name)
    ORDER BY raw_id
), used AS (
    SELECT office_id AS id FROM offices UNION ALL SELECT office_id FROM agents
)
SELECT * FROM offices
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM used) + row_number() OVER (ORDER BY raw_id),
       office_name, '100 Business Parkway, Suite 1', city_name, zip_code, '212-555-0100',
       lower(replace(office_name, ' ', '')) || '@example.com'
FROM added
