-- One row per feed line and numeric field: whether it is well formed, and its value if it also fits.
WITH texts AS (
    SELECT line_id,
           unnest(['raw_id', 'bedrooms', 'sqft', 'bathrooms', 'asking_price', 'closed_price']) AS field_name,
           unnest([raw_id, bedrooms, sqft, bathrooms, asking_price, closed_price]) AS raw
    FROM deal_feed
), stripped AS (
    SELECT *,
           regexp_replace(
               coalesce(CASE WHEN field_name LIKE '%price' THEN translate(raw, '$,', '') ELSE raw END, ''),
               '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS digits
    FROM texts
)
SELECT line_id, field_name, raw,
       CASE WHEN field_name IN ('raw_id', 'bedrooms', 'sqft') THEN regexp_full_match(digits, '[+-]?[0-9]+')
            ELSE regexp_full_match(digits, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
       END AS well_formed,
       CASE WHEN NOT well_formed THEN CASE WHEN field_name LIKE '%price' THEN 0 END
            WHEN field_name = 'raw_id' THEN try_cast(digits AS BIGINT)
            WHEN field_name IN ('bedrooms', 'sqft') THEN try_cast(digits AS INTEGER)
            WHEN field_name = 'bathrooms' THEN try_cast(try_cast(digits AS DECIMAL(18, 1)) AS DECIMAL(3, 1))
            ELSE try_cast(try_cast(digits AS DECIMAL(18, 2)) AS DECIMAL(12, 2))
       END::DECIMAL(22, 2) AS number
FROM stripped
