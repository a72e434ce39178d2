-- Staging after the latest delivery, with what that did to each record.
-- uses: checked_lines
WITH versions AS (
    SELECT * EXCLUDE (line_id, delivered_on, reason),
           delivered_on = (SELECT max(delivered_on) FROM deal_feed) AS in_batch
    FROM checked_lines
    WHERE reason IS NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY raw_id, in_batch)
), variants AS (
    SELECT raw_id, count(*) AS n FROM (SELECT DISTINCT * EXCLUDE (in_batch) FROM versions) GROUP BY raw_id
)
SELECT versions.* EXCLUDE (in_batch),
       CASE WHEN NOT in_batch THEN 'kept'
            WHEN count(*) OVER (PARTITION BY raw_id) = 1 THEN 'inserted'
            WHEN n = 1 THEN 'same' ELSE 'updated' END AS action
FROM versions JOIN variants USING (raw_id)
QUALIFY in_batch = max(in_batch) OVER (PARTITION BY raw_id)
