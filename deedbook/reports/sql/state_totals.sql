-- Closed deals by the state of the closing agent's office.
-- uses: staffed_deals
SELECT state_name, state_abbr, count(transaction_id) AS closed_deals,
       sum(coalesce(agreed_price, 0))::DECIMAL(22, 2) AS total_transaction_volume,
       sum(coalesce(earned, 0))::DECIMAL(22, 2) AS gross_revenue,
       sum(coalesce(spent, 0))::DECIMAL(22, 2) AS total_expenses,
       (gross_revenue - total_expenses)::DECIMAL(22, 2) AS net_profit
FROM (VALUES ('New York', 'NY'), ('New Jersey', 'NJ'), ('Connecticut', 'CT')) AS states (state_name, state_abbr)
LEFT JOIN staffed_deals USING (state_abbr)
GROUP BY state_name, state_abbr
