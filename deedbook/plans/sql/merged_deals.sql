-- The deals after a load.
-- uses: stored_deals, fed_deals
WITH used AS (
    SELECT transaction_id AS id FROM deals
    UNION ALL SELECT transaction_id FROM revenues
    UNION ALL SELECT transaction_id FROM expenses
)
SELECT coalesce(transaction_id, (SELECT coalesce(max(id), 0) FROM used) + head.closed_arrival) AS transaction_id,
       address, zip_code, list_date,
       coalesce(buyer_client_id, head.buyer_client_id) AS buyer_client_id,
       if(transaction_id IS NULL, head.agent_email, email) AS agent_email,
       coalesce(tail.agreed_price, agreed_price) AS agreed_price,
       coalesce(tail.closing_date, closing_date) AS closing_date,
       coalesce(status, 'Closed') AS status
FROM stored_deals
LEFT JOIN agents ON agent_id = closing_agent_id
FULL JOIN fed_deals USING (address, zip_code, list_date)
