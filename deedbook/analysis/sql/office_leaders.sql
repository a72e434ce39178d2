-- Each office's three most profitable agents per year.
-- uses: staffed_deals
SELECT *, rank() OVER (PARTITION BY office_name, closing_year ORDER BY net_profit DESC) AS office_rank
FROM (
    SELECT office_name, year(closing_date)::INTEGER AS closing_year, agent_id, agent_name, count(*) AS closed_deals,
           sum(coalesce(earned - spent, 0))::DECIMAL(22, 2) AS net_profit
    FROM staffed_deals
    GROUP BY ALL
)
QUALIFY office_rank <= 3
