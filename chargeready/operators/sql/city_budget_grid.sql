-- Reference result of the city budget grid query.
SELECT city, budget, model, price, final_score,
  CASE WHEN final_score >= 75 THEN 'Sangat Layak' WHEN final_score >= 50 THEN 'Layak dengan Catatan' ELSE 'Belum Layak' END AS verdict
FROM (
  SELECT s.city, g.budget, top.model, top.price,
    round_even((5e-1 * s.readiness_score + 5e-1 *
      CASE WHEN g.budget > 0 THEN CASE WHEN top.price <= g.budget THEN 100e0
        ELSE round_even(100 * exp(-2e0 * ((top.price - g.budget) / g.budget)) * 10, 0) / 10 END END) * 10, 0) / 10 AS final_score
  FROM scores s
  CROSS JOIN (SELECT CAST(b AS DOUBLE) AS budget FROM range(150, 901, 10) t(b)) g
  CROSS JOIN (SELECT model, price, source FROM catalog ORDER BY price ASC NULLS LAST, model ASC, source ASC NULLS LAST LIMIT 1) top
) x
