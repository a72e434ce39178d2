-- The stored values that a load changes, each with the record that brings the new one.
-- uses: resolved_records, stored_listings, stored_deals, fed_listings, fed_deals, expense_shares
WITH homes AS (
    SELECT address, zip_code, arg_max(r, raw_id) AS tail FROM resolved_records r GROUP BY ALL
), relisted AS (
    FROM stored_listings JOIN fed_listings USING (address, zip_code, list_date)
), reclosed AS (
    FROM stored_deals JOIN fed_deals USING (address, zip_code, list_date)
), compared (table_name, row_id, column_name, old_value, new_value, raw_id) AS (
    SELECT 'brokerage_properties', property_id, 'sqft', sqft::VARCHAR, tail.sqft::VARCHAR, tail.raw_id
    FROM brokerage_properties JOIN homes USING (address, zip_code)
    UNION ALL
    SELECT 'listings', listing_id, 'asking_price', asking_price::VARCHAR, tail.asking_price::VARCHAR, tail.raw_id
    FROM relisted
    UNION ALL
    SELECT 'listings', listing_id, 'status', status,
           if(tail.status = 'Closed', if(tail.service_type IN ('Sell', 'Buy'), 'Sold', 'Rented'), tail.status),
           tail.raw_id
    FROM relisted
    UNION ALL
    SELECT 'open_houses', open_house_id, 'attendees_count', attendees_count::VARCHAR, tail.turnout::VARCHAR, tail.raw_id
    FROM open_houses JOIN relisted USING (listing_id)
    WHERE start_time = list_date + INTERVAL 10 DAY
    UNION ALL
    SELECT 'deals', transaction_id, 'agreed_price', agreed_price::VARCHAR, tail.agreed_price::VARCHAR, tail.raw_id
    FROM reclosed
    UNION ALL
    SELECT 'deals', transaction_id, 'closing_date', closing_date::VARCHAR, tail.closing_date::VARCHAR, tail.raw_id
    FROM reclosed
    UNION ALL
    SELECT 'revenues', revenue_id, 'amount', amount::VARCHAR, round(tail.commission, 2)::VARCHAR, tail.raw_id
    FROM revenues JOIN reclosed USING (transaction_id)
    UNION ALL
    SELECT 'expenses', expense_id, 'amount', amount::VARCHAR,
           round(tail.commission::DECIMAL(25, 5) * share, 2)::VARCHAR, tail.raw_id
    FROM expenses JOIN reclosed USING (transaction_id) JOIN expense_shares USING (category_name)
)
SELECT * FROM compared WHERE old_value IS DISTINCT FROM new_value
