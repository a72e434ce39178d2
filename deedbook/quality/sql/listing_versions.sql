-- The runs of equal price and status among each listing's records.
-- uses: staged_rows
WITH records AS (
    SELECT property_address AS address, zip_code, transaction_date AS list_date, raw_id, asking_price, status,
           row_number() OVER (PARTITION BY address, zip_code, list_date ORDER BY raw_id)
           - row_number() OVER (PARTITION BY address, zip_code, list_date, asking_price, status ORDER BY raw_id) AS run
    FROM staged_rows
), runs AS (
    SELECT * EXCLUDE (raw_id), min(raw_id) AS from_raw_id, count(*) AS record_count FROM records GROUP BY ALL
)
SELECT address, zip_code, list_date, (row_number() OVER history)::INTEGER AS version_no, asking_price, status,
       from_raw_id, lead(from_raw_id) OVER history AS until_raw_id, record_count,
       (asking_price - lag(asking_price) OVER history)::DECIMAL(22, 2) AS price_change
FROM runs
WINDOW history AS (PARTITION BY address, zip_code, list_date ORDER BY from_raw_id)
