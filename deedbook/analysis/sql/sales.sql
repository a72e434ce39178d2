-- The closed deals that say what a home is worth.
-- uses: closed_homes
SELECT *, year(closing_date)::INTEGER AS closing_year, agreed_price / sqft AS ppsf
FROM closed_homes
WHERE agreed_price > 0 AND sqft > 0 AND service_name IN ('Sell', 'Buy')
