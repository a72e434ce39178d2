-- Each delivery's verdict when staged all or nothing, and staging after it.
-- uses: checked_lines
WITH verdicts AS (
    SELECT delivered_on, count(*) AS line_count, count(reason) AS bad_lines,
           min(line_id) FILTER (reason IS NOT NULL) AS first_bad_line_id, count(reason) = 0 AS committed
    FROM checked_lines
    GROUP BY delivered_on
), states AS (
    SELECT v.delivered_on, l.asking_price
    FROM verdicts v JOIN checked_lines l ON l.delivered_on <= v.delivered_on
    WHERE l.delivered_on IN (SELECT delivered_on FROM verdicts WHERE committed)
    QUALIFY row_number() OVER (PARTITION BY v.delivered_on, raw_id ORDER BY l.delivered_on DESC, line_id DESC) = 1
)
SELECT verdicts.*, count(asking_price) AS staged_rows, coalesce(sum(asking_price), 0)::DECIMAL(22, 2) AS asking_total
FROM verdicts LEFT JOIN states USING (delivered_on)
GROUP BY ALL
