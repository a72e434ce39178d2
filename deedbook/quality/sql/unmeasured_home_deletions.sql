-- What deleting the homes with no floor area does.
SELECT property_id, blocking_listings, blocking_listings = 0 AS deleted, if(deleted, links, 0) AS links_removed
FROM (
    SELECT property_id,
           (SELECT count(*) FROM listings l WHERE l.property_id = p.property_id) AS blocking_listings,
           (SELECT count(*) FROM school_proximity s WHERE s.property_id = p.property_id) AS links
    FROM brokerage_properties p
    WHERE sqft = 0
)
