-- Sellers who have used one service only.
SELECT client_id, concat(first_name, ' ', last_name) AS client_name, email, 1::BIGINT AS services_used
FROM brokerage_clients
WHERE client_id IN (SELECT seller_client_id FROM listings GROUP BY ALL HAVING min(service_name) = max(service_name))
