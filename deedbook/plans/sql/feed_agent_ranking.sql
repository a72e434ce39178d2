-- The agents' ranking on the feed alone.
-- uses: merged_agents, merged_deals, merged_revenues, merged_expenses
-- books: empty
WITH spent AS (SELECT address, zip_code, list_date, sum(amount) AS cost FROM merged_expenses GROUP BY ALL)
SELECT agent_email, concat(first_name, ' ', last_name) AS agent_name, office_name, count(*) AS closed_deals,
       sum(agreed_price)::DECIMAL(22, 2) AS total_transaction_volume,
       sum(amount)::DECIMAL(22, 2) AS gross_revenue,
       sum(cost)::DECIMAL(22, 2) AS total_expenses,
       sum(amount - cost)::DECIMAL(22, 2) AS net_profit,
       rank() OVER (ORDER BY sum(amount - cost) DESC) AS profit_rank
FROM merged_deals
JOIN merged_revenues USING (address, zip_code, list_date)
JOIN spent USING (address, zip_code, list_date)
JOIN merged_agents ON email = agent_email
GROUP BY agent_email, agent_name, office_name
