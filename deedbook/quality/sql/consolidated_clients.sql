-- What each remaining client holds once every identity group is merged into its lowest id.
-- uses: identity_groups
WITH listed AS (
    SELECT group_id, count(*) AS n FROM listings JOIN identity_groups ON client_id = seller_client_id GROUP BY ALL
), bought AS (
    SELECT group_id, count(*) AS n FROM deals JOIN identity_groups ON client_id = buyer_client_id GROUP BY ALL
), visited AS (
    SELECT group_id, count(*) AS n, count(DISTINCT open_house_id) AS kept
    FROM open_house_attendees JOIN identity_groups USING (client_id)
    GROUP BY ALL
)
SELECT client_id, group_size - 1 AS clients_removed, coalesce(listed.n, 0) AS listing_count,
       coalesce(bought.n, 0) AS deal_count, coalesce(kept, 0) AS sign_ins,
       coalesce(visited.n - kept, 0) AS sign_ins_dropped
FROM identity_groups
LEFT JOIN listed USING (group_id) LEFT JOIN bought USING (group_id) LEFT JOIN visited USING (group_id)
WHERE client_id = group_id
