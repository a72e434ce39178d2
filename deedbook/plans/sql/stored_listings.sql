-- The stored listings whose home exists.
SELECT listings.*, address, zip_code FROM listings JOIN brokerage_properties USING (property_id)
