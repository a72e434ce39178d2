-- The mean closed price per square foot in each neighborhood. Unit prices are whole multiples of 10^-20, cut
-- off towards zero; the few units lost that way are given back before the mean is rounded.
-- uses: closed_homes
WITH means AS (
    SELECT neighborhood_name, city_name, count(*) AS closed_deals,
           sum((agreed_price * 100)::HUGEINT * 1e18::HUGEINT // nullif(sqft, 0)) // nullif(count(nullif(sqft, 0)), 0)
               AS units
    FROM closed_homes
    GROUP BY ALL
)
SELECT * EXCLUDE (units), ((units + 2 * sign(units)) // 1e17::HUGEINT * 0.001)::DECIMAL(22, 2) AS avg_price_per_sqft
FROM means
