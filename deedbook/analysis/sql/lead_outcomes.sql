-- Open-house leads and how many of them closed.
WITH visitors AS (
    SELECT listing_id, client_id, service_name, count(*) AS visits, min(signed_in_at)::DATE AS first_visit,
           CASE WHEN bool_or(interest_level = 'High') THEN 'High'
                WHEN bool_or(interest_level = 'Medium') THEN 'Medium'
                WHEN bool_or(interest_level = 'Low') THEN 'Low' ELSE 'Other' END AS interest
    FROM open_house_attendees JOIN open_houses USING (open_house_id) JOIN listings USING (listing_id)
    GROUP BY listing_id, client_id, service_name
), judged AS (
    SELECT *, EXISTS (
        FROM deals d
        WHERE d.listing_id = v.listing_id AND buyer_client_id = client_id AND status = 'Closed'
          AND closing_date >= first_visit
    ) AS won
    FROM visitors v
)
SELECT service_name, interest, count(*) AS leads, count(*) FILTER (visits > 1) AS repeat_leads,
       count(*) FILTER (won) AS won_leads, (100 * won_leads / leads)::DECIMAL(30, 9)::DECIMAL(22, 2) AS win_rate_pct
FROM judged
GROUP BY service_name, interest
