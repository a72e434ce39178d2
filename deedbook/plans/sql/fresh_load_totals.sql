-- Control totals after loading the feed into an empty warehouse.
-- uses: load_totals, staged_rows, loaded_schools
-- books: empty
SELECT stage, table_name, row_count, amount_total::DECIMAL(22, 2) AS amount_total,
       CASE WHEN table_name = 'staging_raw_data' THEN (SELECT min(raw_id) FROM staged_rows)
            WHEN table_name = 'schools' THEN (SELECT min(school_id) FROM loaded_schools)
            WHEN row_count > 0 THEN 1 END AS min_id
FROM load_totals
