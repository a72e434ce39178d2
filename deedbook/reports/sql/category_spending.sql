-- Spending per category and its share.
SELECT category_name, sum(amount)::DECIMAL(22, 2) AS total_spent,
       (100 * sum(amount) / nullif(sum(sum(amount)) OVER (), 0))::DECIMAL(30, 9)::DECIMAL(22, 2)
           AS pct_of_total_expenses
FROM expenses
GROUP BY category_name
