-- Control totals of a load into the stored books.
-- uses: load_totals, book_rows, listed_cities, commission_rates, expense_shares
WITH held AS (
    SELECT table_name, count(*) AS rows_before, count(*) FILTER (NOT reachable) AS unreached,
           sum(amount) FILTER (NOT reachable) AS unreached_amount
    FROM book_rows
    GROUP BY table_name
    -- Codes that only the books know are added to their lookup.
    UNION ALL SELECT 'cities', 0, count(*), NULL
              FROM (SELECT city_name FROM offices UNION SELECT city_name FROM brokerage_properties)
              ANTI JOIN listed_cities USING (city_name)
    UNION ALL SELECT 'service_types', 0, count(DISTINCT service_name), NULL
              FROM listings ANTI JOIN commission_rates USING (service_name)
    UNION ALL SELECT 'property_types', 0, count(DISTINCT property_type), NULL FROM brokerage_properties
              WHERE property_type NOT IN ('Condo', 'Co-op', 'Single Family', 'Townhouse', 'Multi-Family')
    UNION ALL SELECT 'expense_categories', 0, count(DISTINCT category_name), NULL
              FROM expenses ANTI JOIN expense_shares USING (category_name)
              WHERE category_name NOT IN ('Inspection & Appraisal', 'Title & Escrow')
), changes AS (
    SELECT 'properties' AS table_name, count(*) AS rows_changed
    FROM brokerage_properties b JOIN merged_properties a USING (property_id) WHERE a.sqft <> b.sqft
    UNION ALL SELECT 'listings', count(*) FROM listings b JOIN merged_listings a USING (listing_id)
              WHERE a.asking_price <> b.asking_price OR a.status <> b.status
    UNION ALL SELECT 'open_houses', count(*) FROM open_houses b JOIN merged_open_houses a USING (open_house_id)
              WHERE a.attendees_count IS DISTINCT FROM b.attendees_count
    UNION ALL SELECT 'transactions', count(*) FROM deals b JOIN merged_deals a USING (transaction_id)
              WHERE a.agreed_price <> b.agreed_price OR a.closing_date <> b.closing_date
    UNION ALL SELECT 'revenues', count(*) FROM revenues b JOIN merged_revenues a USING (revenue_id)
              WHERE a.amount <> b.amount
    UNION ALL SELECT 'expenses', count(*) FROM expenses b JOIN merged_expenses a USING (expense_id)
              WHERE a.amount <> b.amount
)
SELECT table_name, coalesce(rows_before, 0) AS rows_before, row_count + coalesce(unreached, 0) AS rows_after,
       coalesce(rows_changed, 0) AS rows_changed,
       (amount_total + coalesce(unreached_amount, 0))::DECIMAL(22, 2) AS amount_total
FROM load_totals LEFT JOIN held USING (table_name) LEFT JOIN changes USING (table_name)
