-- Reference result of the affordable model counts query.
SELECT r.request_id, r.budget,
  CASE WHEN r.budget > 0 THEN (SELECT count(*) FROM catalog c WHERE c.price IS NOT NULL AND c.price <= r.budget) END AS affordable,
  (SELECT min(price) FROM catalog) AS cheapest_price
FROM requests r
