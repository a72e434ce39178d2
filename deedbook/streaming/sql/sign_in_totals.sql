-- Sign-ins per open house.
SELECT open_house_id, listing_id, count(*) AS sign_ins, count(*) FILTER (interest_level = 'High') AS high_interest,
       min(signed_in_at) AS first_sign_in, max(signed_in_at) AS last_sign_in,
       if(sign_ins >= 8, if(sign_ins >= 15, 'High Turnout (15+ Attendees)', 'Moderate Turnout (8-14 Attendees)'),
          'Standard Turnout (<8 Attendees)') AS turnout_tier
FROM open_house_attendees JOIN open_houses USING (open_house_id)
GROUP BY open_house_id, listing_id
