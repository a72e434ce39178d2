-- The expenses after a load.
-- uses: stored_deals, fed_deals, expense_shares
WITH fed AS (
    SELECT *, unnest((SELECT list(s) FROM expense_shares s), recursive := true) FROM fed_deals
)
SELECT coalesce(expense_id, (SELECT coalesce(max(expense_id), 0) FROM expenses) + 3 * (head.closed_arrival - 1) + place)
           AS expense_id,
       address, zip_code, list_date, category_name,
       coalesce(round(tail.commission::DECIMAL(25, 5) * share, 2), amount)::DECIMAL(12, 2) AS amount,
       coalesce(expense_date, head.closing_date) AS expense_date
FROM expenses JOIN stored_deals USING (transaction_id) FULL JOIN fed USING (address, zip_code, list_date, category_name)
