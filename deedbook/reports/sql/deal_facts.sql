-- One wide row per deal.
-- uses: deal_amounts
SELECT transaction_id, d.status, closing_date, strftime(closing_date, '%Y-%m') AS tx_month, agreed_price,
       service_name, asking_price, (closing_date - list_date)::INTEGER AS days_to_close,
       neighborhood_name, p.city_name, property_type, sqft, first_name || ' ' || last_name AS agent_name, office_name,
       coalesce(earned, 0)::DECIMAL(22, 2) AS gross_revenue, coalesce(spent, 0)::DECIMAL(22, 2) AS total_expenses,
       (gross_revenue - total_expenses)::DECIMAL(22, 2) AS net_profit
FROM deal_amounts d
LEFT JOIN listings USING (listing_id)
LEFT JOIN brokerage_properties p USING (property_id)
LEFT JOIN agents ON agents.agent_id = closing_agent_id
LEFT JOIN offices USING (office_id)
