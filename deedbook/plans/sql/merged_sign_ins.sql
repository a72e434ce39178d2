-- The sign-ins after a load.
-- uses: stored_listings, resolved_records, client_seats
WITH signed AS (
    SELECT address, zip_code, list_date, start_time, client_id, signed_in_at, interest_level
    FROM open_house_attendees JOIN open_houses USING (open_house_id) JOIN stored_listings USING (listing_id)
), visits AS (
    SELECT address, zip_code, list_date, list_date + INTERVAL 10 DAY AS start_time,
           (start + row_no + 3 * unnest(range(turnout))) % seats AS seat
    FROM resolved_records
)
SELECT * FROM signed
UNION ALL
SELECT DISTINCT address, zip_code, list_date, start_time, client_id, start_time + INTERVAL 1 HOUR, 'High'
FROM visits JOIN client_seats USING (seat) ANTI JOIN signed USING (address, zip_code, list_date, start_time, client_id)
