-- Clients connected by shared emails and phones.
WITH RECURSIVE contacts AS (
    SELECT client_id, 'email ' || lower(trim(email, ' ')) AS contact FROM brokerage_clients WHERE trim(email, ' ') <> ''
    UNION ALL
    SELECT client_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM brokerage_clients
    WHERE length(digits) = 10 AND digits <> repeat(digits[1], 10)
), ties AS (
    SELECT DISTINCT a.client_id, b.client_id AS other FROM contacts a JOIN contacts b USING (contact)
), reached (origin, client_id) AS (
    SELECT client_id, client_id FROM brokerage_clients
    UNION
    SELECT origin, other FROM reached JOIN ties USING (client_id) WHERE origin < other
)
SELECT client_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY client_id
