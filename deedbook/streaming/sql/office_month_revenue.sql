-- Revenues of closed deals per office and closing month.
-- uses: staffed_deals
SELECT office_name, strftime(closing_date, '%Y-%m') AS tx_month, count(*) AS revenue_count,
       sum(amount)::DECIMAL(22, 2) AS monthly_rev, max(revenue_date) AS last_revenue_date
FROM staffed_deals JOIN revenues USING (transaction_id)
GROUP BY ALL
