-- Each sale listing against the similar homes sold in the year before.
-- uses: sales
WITH offered AS (
    SELECT * FROM listings JOIN brokerage_properties USING (property_id)
    WHERE service_name IN ('Sell', 'Buy') AND sqft > 0
)
SELECT listing_id, count(transaction_id) AS comparable_count, sum(agreed_price) / sum(s.sqft) AS comparable_ppsf,
       comparable_ppsf * o.sqft AS indicated_price, asking_price / indicated_price AS ask_ratio
FROM offered o
LEFT JOIN sales s
  ON s.neighborhood_name = o.neighborhood_name AND s.city_name = o.city_name AND s.property_type = o.property_type
 AND s.bedrooms = o.bedrooms AND s.property_id <> o.property_id
 AND closing_date >= o.list_date - 365 AND closing_date < o.list_date
GROUP BY listing_id, o.sqft, asking_price
