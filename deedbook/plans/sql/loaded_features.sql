-- The standard features of the feed's homes.
-- uses: resolved_records
SELECT address, zip_code,
       unnest(['HVAC System', 'Flooring']) AS feature_name, unnest(['Central Air', 'Hardwood Oak']) AS feature_value
FROM (SELECT DISTINCT address, zip_code FROM resolved_records)
