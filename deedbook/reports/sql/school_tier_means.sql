-- Closed prices by the tier of each linked school. Unit prices are whole multiples of 10^-20, cut off towards
-- zero; the few units lost that way are given back before the mean is rounded.
-- uses: closed_homes
WITH means AS (
    SELECT if(school_rating >= 9, 'A+ Tier (Rating 9.0-10.0)', 'Standard Tier (Rating < 9.0)') AS school_tier,
           count(DISTINCT property_id) AS property_count,
           sum((agreed_price * 100)::HUGEINT * 1e18::HUGEINT // nullif(sqft, 0)) // nullif(count(nullif(sqft, 0)), 0)
               AS units,
           (sum(agreed_price * 1000)::HUGEINT // count(*) * 0.001)::DECIMAL(22, 2) AS avg_agreed_price
    FROM closed_homes JOIN school_proximity USING (property_id)
    GROUP BY ALL
)
SELECT school_tier, property_count,
       ((units + 2 * sign(units)) // 1e17::HUGEINT * 0.001)::DECIMAL(22, 2) AS avg_agreed_ppsf, avg_agreed_price
FROM means
