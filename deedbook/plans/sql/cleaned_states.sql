-- Each line's state as a code, and whether it fell back to the default.
WITH named AS (
    SELECT line_id, state_code AS raw_state,
           upper(regexp_replace(state_code, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')) AS spelling,
           CASE WHEN spelling IN ('NY', 'NEW YORK') THEN 'NY'
                WHEN spelling IN ('NJ', 'NEW JERSEY') THEN 'NJ'
                WHEN spelling IN ('CT', 'CONNECTICUT') THEN 'CT' END AS code
    FROM deal_feed
)
SELECT line_id, raw_state, coalesce(code, 'NY') AS state_code, code IS NULL AS defaulted FROM named
