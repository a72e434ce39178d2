-- What deleting the unassigned clients does.
SELECT client_id, blocking_listings, blocking_deals, blocking_listings + blocking_deals = 0 AS deleted,
       if(deleted, sign_ins, 0) AS sign_ins_removed
FROM (
    SELECT client_id,
           (SELECT count(*) FROM listings WHERE seller_client_id = client_id) AS blocking_listings,
           (SELECT count(*) FROM deals WHERE buyer_client_id = client_id) AS blocking_deals,
           (SELECT count(*) FROM open_house_attendees a WHERE a.client_id = c.client_id) AS sign_ins
    FROM brokerage_clients c
    WHERE assigned_agent_id IS NULL
)
