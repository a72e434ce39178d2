-- The number of rows of each published report.
-- uses: agent_ranking, buyer_quartiles, month_on_month_growth, neighborhood_means, conversion_rates
-- uses: school_tier_means, single_service_sellers, turnout_tier_means, category_spending, state_totals
SELECT 1 AS report_no, 'agent_scorecard' AS report_name, count(*) AS row_count FROM agent_ranking
UNION ALL SELECT 2, 'buyer_value_quartiles', count(*) FROM buyer_quartiles
UNION ALL SELECT 3, 'office_monthly_growth', count(*) FROM month_on_month_growth
UNION ALL SELECT 4, 'neighborhood_price_per_sqft', count(*) FROM neighborhood_means
UNION ALL SELECT 5, 'listing_conversion', count(*) FROM conversion_rates
UNION ALL SELECT 6, 'school_tier_prices', count(*) FROM school_tier_means
UNION ALL SELECT 7, 'cross_sell_clients', count(*) FROM single_service_sellers
UNION ALL SELECT 8, 'open_house_turnout', count(*) FROM turnout_tier_means
UNION ALL SELECT 9, 'expense_breakdown', count(*) FROM category_spending
UNION ALL SELECT 10, 'state_market_dashboard', count(*) FROM state_totals
