-- Listings that contradict their deal.
WITH judged AS (
    SELECT listing_id, l.status AS listing_status, transaction_id, d.status AS deal_status,
           l.status IN ('Sold', 'Rented') AND d.status IS DISTINCT FROM 'Closed' AS converted_without_deal,
           l.status NOT IN ('Sold', 'Rented') AND d.status = 'Closed' AS deal_not_converted,
           (l.status, service_name) IN (('Sold', 'Lease'), ('Rented', 'Sell'), ('Rented', 'Buy')) AS wrong_outcome,
           closing_date < list_date AS closed_before_listed,
           buyer_client_id = seller_client_id AS buyer_is_seller
    FROM listings l LEFT JOIN deals d USING (listing_id)
), findings AS (
    UNPIVOT judged ON COLUMNS(* EXCLUDE (listing_id, listing_status, transaction_id, deal_status))
    INTO NAME finding VALUE applies
)
SELECT listing_id, finding, listing_status, transaction_id, deal_status FROM findings WHERE applies
