-- Office revenue against the last month that had any. Division is on whole cents, so that it is exact.
-- uses: office_month_revenue
SELECT office_name, tx_month, monthly_rev, lag(monthly_rev) OVER months AS prev_month_rev,
       (((monthly_rev - prev_month_rev) * 100)::HUGEINT * 100000 // nullif(prev_month_rev * 100, 0)::HUGEINT
        * 0.001)::DECIMAL(22, 2) AS mom_growth_pct
FROM office_month_revenue
WINDOW months AS (PARTITION BY office_name ORDER BY tx_month)
