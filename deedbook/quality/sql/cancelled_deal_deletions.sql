-- What deleting the cancelled deals does.
-- uses: deal_amounts
SELECT transaction_id,
       (SELECT count(*) FROM revenues r WHERE r.transaction_id = d.transaction_id) AS revenue_rows,
       (SELECT count(*) FROM expenses e WHERE e.transaction_id = d.transaction_id) AS expense_rows,
       coalesce(earned, 0)::DECIMAL(22, 2) AS revenue_removed, coalesce(spent, 0)::DECIMAL(22, 2) AS expenses_removed
FROM deal_amounts d
WHERE status = 'Cancelled'
