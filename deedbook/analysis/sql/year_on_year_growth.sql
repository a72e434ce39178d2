-- Office revenue on a full calendar. Division is on whole cents, so that it is exact.
-- uses: office_month_revenue
WITH calendar AS (
    SELECT office_name,
           strftime(unnest(generate_series(min(tx_month || '-01')::DATE, max(tx_month || '-01')::DATE,
                                           INTERVAL 1 MONTH)), '%Y-%m') AS tx_month
    FROM office_month_revenue
    GROUP BY office_name
), filled AS (
    SELECT office_name, tx_month, coalesce(monthly_rev, 0) AS monthly_rev
    FROM calendar LEFT JOIN office_month_revenue USING (office_name, tx_month)
)
SELECT *,
       (sum(monthly_rev) OVER (PARTITION BY office_name, left(tx_month, 4) ORDER BY tx_month))::DECIMAL(22, 2)
           AS ytd_rev,
       lag(monthly_rev, 12) OVER (PARTITION BY office_name ORDER BY tx_month) AS year_ago_rev,
       (((monthly_rev - year_ago_rev) * 100)::HUGEINT * 100000 // nullif(year_ago_rev * 100, 0)::HUGEINT
        * 0.001)::DECIMAL(22, 2) AS yoy_growth_pct
FROM filled
