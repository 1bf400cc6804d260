-- Reference result of the alpha sensitivity query.
SELECT city, CAST(i AS DOUBLE) / 1e1 AS alpha,
  round_even(((CAST(i AS DOUBLE) / 1e1) * infra_score + (1e0 - CAST(i AS DOUBLE) / 1e1) * quality_score) * 10, 0) / 10 AS readiness
FROM scores CROSS JOIN range(0, 11) t(i)
