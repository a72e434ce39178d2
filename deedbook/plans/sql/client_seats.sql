-- The clients' places from 0 by ascending id.
-- uses: merged_clients
SELECT client_id, email, row_number() OVER (ORDER BY client_id) - 1 AS seat, count(*) OVER () AS seats
FROM merged_clients
