-- The cities in which the firm works.
SELECT *
FROM (VALUES ('New York', 'NY'), ('Jersey City', 'NJ'), ('Hoboken', 'NJ'), ('Stamford', 'CT'), ('Greenwich', 'CT'))
     AS cities (city_name, state_abbr)
