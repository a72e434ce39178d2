-- The stored deals whose listing and home exist.
-- uses: stored_listings
SELECT deals.*, address, zip_code, list_date FROM deals JOIN stored_listings USING (listing_id)
