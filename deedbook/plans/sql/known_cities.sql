-- The cities that a load accepts: the listed ones, and those on stored rows.
-- uses: listed_cities
SELECT city_name FROM listed_cities UNION SELECT city_name FROM offices UNION SELECT city_name FROM brokerage_properties
