-- Values on more than 0.3% of the feed's lines.
WITH cells AS (
    UNPIVOT (
        SELECT coalesce(COLUMNS(['agent_email', 'client_email', 'office_name', 'property_address', 'zip_code']), '')
        FROM deal_feed
    ) ON COLUMNS(*) INTO NAME field_name VALUE field_value
), counts AS (
    SELECT field_name, field_value, count(*) AS approx_lines, (SELECT count(*) FROM deal_feed) AS total_lines
    FROM cells
    GROUP BY field_name, field_value
)
SELECT * FROM counts WHERE approx_lines > total_lines * 0.003::DOUBLE
