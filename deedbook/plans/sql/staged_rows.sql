-- The staging table after a load of the whole feed.
-- uses: latest_lines
SELECT * EXCLUDE (line_id) FROM latest_lines
