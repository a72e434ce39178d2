-- Every row of the books under its warehouse table's name, with its amount and whether a load can reach it.
-- uses: stored_listings, stored_deals
WITH reachable_open_houses AS (SELECT open_house_id FROM open_houses SEMI JOIN stored_listings USING (listing_id))
SELECT 'offices' AS table_name, NULL AS amount, true AS reachable FROM offices
UNION ALL SELECT 'agents', NULL, true FROM agents
UNION ALL SELECT 'clients', NULL, true FROM brokerage_clients
UNION ALL SELECT 'properties', NULL, true FROM brokerage_properties
UNION ALL SELECT 'property_school_proximity', NULL, property_id IN (SELECT property_id FROM brokerage_properties)
          FROM school_proximity
UNION ALL SELECT 'listings', asking_price, listing_id IN (SELECT listing_id FROM stored_listings) FROM listings
UNION ALL SELECT 'transactions', agreed_price, listing_id IN (SELECT listing_id FROM stored_listings) FROM deals
UNION ALL SELECT 'revenues', amount, transaction_id IN (SELECT transaction_id FROM stored_deals) FROM revenues
UNION ALL SELECT 'expenses', amount, transaction_id IN (SELECT transaction_id FROM stored_deals) FROM expenses
UNION ALL SELECT 'open_houses', NULL, open_house_id IN (FROM reachable_open_houses) FROM open_houses
UNION ALL SELECT 'open_house_attendees', NULL, open_house_id IN (FROM reachable_open_houses) FROM open_house_attendees
