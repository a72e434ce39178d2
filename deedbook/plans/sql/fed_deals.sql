-- The first and last closed record of each listing in the feed.
-- uses: resolved_records
SELECT address, zip_code, list_date, arg_min(r, raw_id) AS head, arg_max(r, raw_id) AS tail
FROM resolved_records r
WHERE status = 'Closed'
GROUP BY ALL
