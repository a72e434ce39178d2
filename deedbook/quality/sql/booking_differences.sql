-- Commissions and standard expenses that differ from the rates.
-- uses: commission_rates, expense_shares
WITH due AS (
    SELECT transaction_id, agreed_price::DECIMAL(22, 2) * rate AS commission
    FROM deals JOIN listings USING (listing_id) JOIN commission_rates USING (service_name)
    WHERE deals.status = 'Closed'
), items AS (
    SELECT transaction_id, 'Commission' AS item, round(commission, 2) AS expected FROM due
    UNION ALL
    SELECT transaction_id, category_name, round(commission * share, 2)
    FROM (SELECT *, unnest((SELECT list(s) FROM expense_shares s), recursive := true) FROM due)
), entries AS (
    SELECT transaction_id, 'Commission' AS item, amount AS booked FROM revenues
    UNION ALL SELECT transaction_id, category_name, amount FROM expenses
)
SELECT transaction_id, item, expected::DECIMAL(12, 2) AS expected, booked,
       (coalesce(booked, 0) - expected)::DECIMAL(22, 2) AS difference
FROM items LEFT JOIN entries USING (transaction_id, item)
WHERE booked IS DISTINCT FROM expected
