-- Reference result of the budget scores query.
SELECT b.budget, p.price,
  CASE WHEN b.budget > 0 THEN CASE WHEN p.price <= b.budget THEN 100e0
    ELSE round_even(100 * exp(-2e0 * ((p.price - b.budget) / b.budget)) * 10, 0) / 10 END END AS budget_score
FROM (SELECT DISTINCT budget FROM readiness_requests WHERE budget IS NOT NULL) b
CROSS JOIN (SELECT DISTINCT price FROM catalog WHERE price IS NOT NULL) p
