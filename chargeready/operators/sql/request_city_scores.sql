-- Reference result of the request city scores query.
SELECT r.request_id, r.city, r.budget, s.infra_score, s.quality_score, s.readiness_score
FROM requests r JOIN scores s ON s.city = r.city
