-- Closed deals summed for the firm, states, offices and agents.
-- uses: staffed_deals
WITH levels AS (
    SELECT agreed_price, coalesce(earned, 0) AS earned, coalesce(spent, 0) AS spent,
           unnest(['firm', 'state', 'office', 'agent']) AS level,
           unnest(['All', coalesce(state_abbr, 'Other'), office_name, email]) AS member,
           unnest([NULL, 'All', coalesce(state_abbr, 'Other'), office_name]) AS parent
    FROM staffed_deals
)
SELECT level, member, parent, count(*) AS closed_deals, sum(agreed_price)::DECIMAL(22, 2) AS total_transaction_volume,
       sum(earned)::DECIMAL(22, 2) AS gross_revenue, sum(spent)::DECIMAL(22, 2) AS total_expenses,
       sum(earned - spent)::DECIMAL(22, 2) AS net_profit
FROM levels
GROUP BY ALL
