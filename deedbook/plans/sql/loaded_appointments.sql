-- One showing per listing and buyer.
-- uses: resolved_records
SELECT address, zip_code, list_date, buyer_client_id AS client_id, arg_min(agent_email, raw_id) AS agent_email,
       list_date + INTERVAL 5 DAY AS appointment_datetime,
       'In-Person Showing' AS appointment_type, 'Completed' AS status, 'Client showed strong interest' AS notes
FROM resolved_records
GROUP BY address, zip_code, list_date, buyer_client_id
