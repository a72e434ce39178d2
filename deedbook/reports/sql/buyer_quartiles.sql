-- Buyers in four groups by net contribution.
-- uses: deal_amounts
SELECT *, (ntile(4) OVER (ORDER BY net_contribution DESC, client_id))::INTEGER AS clv_quartile
FROM (
    SELECT client_id, concat(first_name, ' ', last_name) AS client_name, count(*) AS total_deals,
           sum(earned - spent)::DECIMAL(22, 2) AS net_contribution
    FROM deal_amounts JOIN brokerage_clients ON client_id = buyer_client_id
    WHERE earned - spent IS NOT NULL
    GROUP BY ALL
)
