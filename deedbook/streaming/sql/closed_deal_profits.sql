-- Each closed deal's profit.
-- uses: deal_amounts
SELECT transaction_id, closing_agent_id,
       earned::DECIMAL(22, 2) AS gross_revenue, spent::DECIMAL(22, 2) AS total_expenses,
       (SELECT count(*) FROM expenses e WHERE e.transaction_id = d.transaction_id) AS expense_count,
       (earned - spent)::DECIMAL(22, 2) AS net_profit
FROM deal_amounts d
WHERE status = 'Closed'
