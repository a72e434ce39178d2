-- Closed prices by the current tier of each linked school, in the arithmetic of school_tier_means.
-- uses: closed_homes
WITH means AS (
    SELECT if(rating >= 9, 'A+ Tier (Rating 9.0-10.0)', 'Standard Tier (Rating < 9.0)') AS school_tier,
           count(DISTINCT property_id) AS property_count,
           sum((agreed_price * 100)::HUGEINT * 1e18::HUGEINT // nullif(sqft, 0)) // nullif(count(nullif(sqft, 0)), 0)
               AS units,
           (sum(agreed_price * 1000)::HUGEINT // count(*) * 0.001)::DECIMAL(22, 2) AS avg_agreed_price,
           count(*) FILTER (coalesce(rating >= 9, false) <> coalesce(school_rating >= 9, false)) AS moved_pairs
    FROM closed_homes JOIN school_proximity USING (property_id) JOIN school_directory USING (school_id)
    GROUP BY ALL
)
SELECT school_tier, property_count,
       ((units + 2 * sign(units)) // 1e17::HUGEINT * 0.001)::DECIMAL(22, 2) AS avg_agreed_ppsf, avg_agreed_price,
       moved_pairs
FROM means
