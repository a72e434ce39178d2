-- The state dashboard after a load into the stored books, and what it gained.
-- uses: state_totals, listed_cities, merged_offices, merged_agents, merged_deals, merged_revenues, merged_expenses
WITH all_deals AS (
    SELECT transaction_id, agent_email, agreed_price, status FROM merged_deals
    UNION ALL
    SELECT transaction_id, email, agreed_price, status
    FROM deals JOIN agents ON agent_id = closing_agent_id ANTI JOIN merged_deals USING (transaction_id)
), entries AS (
    SELECT transaction_id, amount AS earned, 0 AS spent
    FROM merged_revenues JOIN merged_deals USING (address, zip_code, list_date)
    UNION ALL SELECT transaction_id, amount, 0 FROM revenues ANTI JOIN merged_revenues USING (revenue_id)
    UNION ALL SELECT transaction_id, 0, amount
              FROM merged_expenses JOIN merged_deals USING (address, zip_code, list_date)
    UNION ALL SELECT transaction_id, 0, amount FROM expenses ANTI JOIN merged_expenses USING (expense_id)
), placed AS (
    SELECT state_abbr, agreed_price, earned, spent
    FROM all_deals
    JOIN merged_agents ON email = agent_email
    JOIN merged_offices USING (office_name)
    JOIN listed_cities USING (city_name)
    LEFT JOIN (SELECT transaction_id, sum(earned) AS earned, sum(spent) AS spent FROM entries GROUP BY ALL)
         USING (transaction_id)
    WHERE status = 'Closed'
)
SELECT state_name, state_abbr, count(agreed_price) AS closed_deals,
       coalesce(sum(agreed_price), 0)::DECIMAL(22, 2) AS total_transaction_volume,
       coalesce(sum(earned), 0)::DECIMAL(22, 2) AS gross_revenue,
       coalesce(sum(spent), 0)::DECIMAL(22, 2) AS total_expenses,
       coalesce(sum(earned - spent), 0)::DECIMAL(22, 2) AS net_profit,
       count(agreed_price) - min(earlier.closed_deals) AS added_deals,
       (coalesce(sum(earned - spent), 0) - min(earlier.net_profit))::DECIMAL(22, 2) AS net_profit_change
FROM state_totals earlier LEFT JOIN placed USING (state_abbr)
GROUP BY state_name, state_abbr
