-- Days to close and price against asking, by the turnout of each open house. Percentages are whole multiples of
-- 10^-20, cut off towards zero; the few units lost that way are given back before the mean is rounded.
WITH means AS (
    SELECT if(attendees_count >= 8,
              if(attendees_count >= 15, 'High Turnout (15+ Attendees)', 'Moderate Turnout (8-14 Attendees)'),
              'Standard Turnout (<8 Attendees)') AS turnout_tier,
           count(*) AS closed_deals,
           (sum(closing_date - list_date) * 100 // count(*) * 0.01)::DECIMAL(22, 1) AS avg_days_to_close,
           sum((agreed_price * 100)::HUGEINT * 1e20::HUGEINT * 100 // nullif(asking_price * 100, 0)::HUGEINT)
               // nullif(count(nullif(asking_price, 0)), 0) AS units
    FROM deals JOIN listings USING (listing_id) JOIN open_houses USING (listing_id)
    WHERE deals.status = 'Closed'
    GROUP BY ALL
)
SELECT * EXCLUDE (units), ((units + 2 * sign(units)) // 1e17::HUGEINT * 0.001)::DECIMAL(22, 2) AS price_to_ask_ratio_pct
FROM means
