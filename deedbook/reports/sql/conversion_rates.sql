-- The share of listings that end sold or rented.
SELECT service_name, count(*) AS total_listings, count(*) FILTER (status IN ('Sold', 'Rented')) AS converted_listings,
       (100 * converted_listings / total_listings)::DECIMAL(30, 9)::DECIMAL(22, 2) AS conversion_rate_pct
FROM listings
GROUP BY service_name
