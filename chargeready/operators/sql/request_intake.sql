-- Reference result of the request intake query.
SELECT request_id, any_value(city) AS city, any_value(budget) AS budget, any_value(requested_at) AS requested_at,
  any_value(city) IS NULL AS city_missing,
  (any_value(budget) IS NULL OR any_value(budget) <= 0) AS budget_invalid,
  (any_value(budget) IS NOT NULL AND (any_value(budget) < 150 OR any_value(budget) > 900
     OR abs(any_value(budget) - round_even(any_value(budget) / 1e1, 0) * 1e1) <> 0)) AS budget_off_form,
  count(*) AS copies
FROM readiness_requests GROUP BY request_id
