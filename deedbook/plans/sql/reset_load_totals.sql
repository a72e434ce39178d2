-- Control totals after a reset, with the rows that it dropped.
-- uses: fresh_load_totals, book_rows
SELECT table_name, (SELECT count(*) FROM book_rows b WHERE b.table_name = t.table_name) AS rows_dropped,
       row_count, amount_total, min_id
FROM fresh_load_totals t
