-- The closed deals whose listing and home exist.
SELECT transaction_id, agreed_price, closing_date, service_name, list_date, brokerage_properties.*
FROM deals JOIN listings USING (listing_id) JOIN brokerage_properties USING (property_id)
WHERE deals.status = 'Closed'
