-- Median prices per square foot by neighborhood and year.
-- uses: sales
WITH areas AS (
    SELECT neighborhood_name, city_name, closing_year, count(*) AS sale_count, median(ppsf) AS median_ppsf
    FROM sales
    GROUP BY ALL
), cities AS (
    SELECT city_name, closing_year, median(ppsf) AS city_median_ppsf FROM sales GROUP BY ALL
), earlier AS (
    SELECT neighborhood_name, city_name, closing_year + 1 AS closing_year, median_ppsf AS prev_year_median_ppsf
    FROM areas
)
SELECT *
FROM areas
JOIN cities USING (city_name, closing_year)
LEFT JOIN earlier USING (neighborhood_name, city_name, closing_year)
