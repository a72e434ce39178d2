-- What deleting the withdrawn and expired listings does.
WITH requests AS (
    SELECT listing_id, if(listing_id IN (SELECT listing_id FROM deals), 'refused', 'deleted') AS action
    FROM listings
    WHERE status IN ('Withdrawn', 'Expired')
), events AS (
    SELECT open_house_id, listing_id, action FROM open_houses JOIN requests USING (listing_id) WHERE action = 'deleted'
)
SELECT 'listings' AS table_name, listing_id AS row_id, listing_id, action FROM requests
UNION ALL SELECT 'open_houses', * FROM events
UNION ALL SELECT 'open_house_attendees', attendee_id, listing_id, action
          FROM open_house_attendees JOIN events USING (open_house_id)
