-- The staged rows that pass all lookups, with everything that the fact tables take from them.
-- uses: staged_rows, failed_lookups, client_seats, known_services
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY raw_id) AS row_no FROM staged_rows
), r AS (
    SELECT numbered.* RENAME (property_address AS address, transaction_date AS list_date),
           client_id AS seller_client_id, seats, client_id % seats + seats AS start, rate
    FROM numbered
    ANTI JOIN failed_lookups USING (raw_id)
    JOIN client_seats ON email = client_email
    JOIN known_services ON service_name = service_type
)
SELECT r.*,
       if(pick.client_id = seller_client_id, spare.client_id, pick.client_id) AS buyer_client_id,
       (row_no % 20 + 3)::INTEGER AS turnout,
       CASE WHEN status = 'Closed' THEN list_date + (row_no % 65 + 18)::INTEGER END AS closing_date,
       CASE WHEN status = 'Closed' THEN (agreed_price * rate)::DECIMAL(16, 5) END AS commission,
       row_no + 1 - min(row_no) OVER () AS arrival,
       row_no + 1 - min(row_no) FILTER (status = 'Closed') OVER () AS closed_arrival
FROM r
JOIN client_seats pick ON pick.seat = (start + 7 * row_no) % r.seats
JOIN client_seats spare ON spare.seat = (start + 1) % r.seats
