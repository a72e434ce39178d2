-- The listings after a load.
-- uses: stored_listings, fed_listings
WITH used AS (
    SELECT listing_id AS id FROM listings
    UNION ALL SELECT listing_id FROM deals
    UNION ALL SELECT listing_id FROM open_houses
)
SELECT coalesce(listing_id, (SELECT coalesce(max(id), 0) FROM used) + head.arrival) AS listing_id,
       address, zip_code, list_date,
       coalesce(seller_client_id, head.seller_client_id) AS seller_client_id,
       if(listing_id IS NULL, head.agent_email, email) AS agent_email,
       coalesce(service_name, head.service_type) AS service_name,
       coalesce(tail.asking_price, asking_price) AS asking_price,
       CASE WHEN tail.status = 'Closed' THEN if(tail.service_type IN ('Sell', 'Buy'), 'Sold', 'Rented')
            ELSE coalesce(tail.status, status) END AS status
FROM stored_listings LEFT JOIN agents USING (agent_id) FULL JOIN fed_listings USING (address, zip_code, list_date)
