-- The latest good line of each record.
-- uses: checked_lines
SELECT * EXCLUDE (line_id, delivered_on, reason), line_id
FROM checked_lines
WHERE reason IS NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY raw_id)
