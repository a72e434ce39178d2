-- Listings that no record names in its latest version.
-- uses: checked_lines, latest_lines
SELECT property_address AS address, zip_code, transaction_date AS list_date, count(*) AS line_count,
       max(line_id) AS last_line_id, arg_max(raw_id, line_id) AS last_raw_id, bool_or(status = 'Closed') AS was_closed
FROM checked_lines
WHERE reason IS NULL
GROUP BY ALL
HAVING NOT bool_or(line_id IN (SELECT line_id FROM latest_lines))
