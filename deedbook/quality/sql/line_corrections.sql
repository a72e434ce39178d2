-- What each line changed against the record's previous good line.
-- uses: checked_lines
WITH cells AS (
    UNPIVOT (
        SELECT line_id, raw_id, COLUMNS(* EXCLUDE (line_id, raw_id, delivered_on, reason))::VARCHAR
        FROM checked_lines
        WHERE reason IS NULL
    ) ON COLUMNS(* EXCLUDE (line_id, raw_id)) INTO NAME column_name VALUE cell
), compared AS (
    SELECT *, lag(line_id) OVER versions AS previous_line_id, cell <> lag(cell) OVER versions AS changed
    FROM cells
    WINDOW versions AS (PARTITION BY raw_id, column_name ORDER BY line_id)
)
SELECT line_id, raw_id, previous_line_id,
       coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (changed), '') AS changed_columns,
       (count(*) FILTER (changed))::INTEGER AS changed_count
FROM compared
WHERE previous_line_id IS NOT NULL
GROUP BY ALL
