-- Agents by net profit.
-- uses: staffed_deals
SELECT *, rank() OVER (ORDER BY net_profit DESC) AS profit_rank
FROM (
    SELECT agent_id, agent_name, office_name, count(*) AS closed_deals,
           sum(agreed_price)::DECIMAL(22, 2) AS total_transaction_volume,
           sum(coalesce(earned, 0))::DECIMAL(22, 2) AS gross_revenue,
           sum(coalesce(spent, 0))::DECIMAL(22, 2) AS total_expenses,
           sum(coalesce(earned - spent, 0))::DECIMAL(22, 2) AS net_profit
    FROM staffed_deals
    GROUP BY ALL
)
