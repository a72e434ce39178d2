-- Each line's prices as exact amounts.
-- uses: parsed_numbers
SELECT line_id,
       (max(number) FILTER (field_name = 'asking_price'))::DECIMAL(12, 2) AS asking_price,
       (max(number) FILTER (field_name = 'closed_price'))::DECIMAL(12, 2) AS agreed_price,
       asking_price IS NULL OR agreed_price IS NULL AS overflow
FROM parsed_numbers
GROUP BY line_id
