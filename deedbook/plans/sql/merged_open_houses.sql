-- The open houses after a load.
-- uses: stored_listings, fed_listings
WITH held AS (
    SELECT open_houses.*, address, zip_code, list_date, email
    FROM open_houses LEFT JOIN agents USING (agent_id) JOIN stored_listings USING (listing_id)
), fed AS (
    SELECT *, list_date + INTERVAL 10 DAY AS start_time FROM fed_listings
), used AS (
    SELECT open_house_id AS id FROM open_houses UNION ALL SELECT open_house_id FROM open_house_attendees
)
SELECT coalesce(open_house_id, (SELECT coalesce(max(id), 0) FROM used) + head.arrival) AS open_house_id,
       address, zip_code, list_date, start_time, coalesce(end_time, start_time + INTERVAL 3 HOUR) AS end_time,
       if(open_house_id IS NULL, head.agent_email, email) AS agent_email,
       coalesce(tail.turnout, attendees_count) AS attendees_count
FROM held FULL JOIN fed USING (address, zip_code, list_date, start_time)
