-- Closed records per office and list month.
-- uses: staged_rows, commission_rates
SELECT office_name, strftime(transaction_date, '%Y-%m') AS list_month, count(*) AS closed_records,
       sum(agreed_price)::DECIMAL(22, 2) AS closed_volume,
       sum(round(agreed_price * rate, 2))::DECIMAL(22, 2) AS commission
FROM staged_rows JOIN commission_rates ON service_name = service_type
WHERE status = 'Closed'
GROUP BY ALL
