-- The buyers of the deals that the feed closes.
-- uses: resolved_records
SELECT DISTINCT address, zip_code, list_date, buyer_client_id AS client_id,
       'Buyer' AS role, 'Primary Purchaser' AS notes
FROM resolved_records
WHERE status = 'Closed'
