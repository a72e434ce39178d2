-- The revenues after a load.
-- uses: stored_deals, fed_deals
SELECT coalesce(revenue_id, (SELECT coalesce(max(revenue_id), 0) FROM revenues) + head.closed_arrival) AS revenue_id,
       address, zip_code, list_date,
       coalesce(round(tail.commission, 2), amount)::DECIMAL(12, 2) AS amount,
       coalesce(revenue_date, head.closing_date) AS revenue_date,
       if(revenue_id IS NULL, round(head.rate * 100, 1) || '% Commission Revenue (' || head.service_type || ')', notes)
           AS notes
FROM revenues JOIN stored_deals USING (transaction_id) FULL JOIN fed_deals USING (address, zip_code, list_date)
