-- Reference result of the unmatched requests query.
SELECT r.request_id, r.city, r.budget,
  CASE WHEN r.city IS NULL THEN 'no_city'
       WHEN lower(regexp_replace(r.city, '{{strip_pattern}}', '', 'g'))
            IN (SELECT lower(regexp_replace(city, '{{strip_pattern}}', '', 'g')) FROM scores) THEN 'case_or_space'
       ELSE 'unknown_city' END AS reason
FROM requests r WHERE NOT EXISTS (SELECT 1 FROM scores s WHERE s.city = r.city)
