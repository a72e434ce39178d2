-- Stated turnout against sign-ins.
SELECT open_house_id, attendees_count, count(attendee_id) AS sign_ins,
       count(*) FILTER (signed_in_at NOT BETWEEN start_time AND end_time) AS outside_hours,
       sign_ins - attendees_count AS difference,
       CASE sign(difference) WHEN 0 THEN 'match' WHEN -1 THEN 'fewer' WHEN 1 THEN 'more' ELSE 'unstated' END AS finding
FROM open_houses LEFT JOIN open_house_attendees USING (open_house_id)
GROUP BY open_house_id, attendees_count
