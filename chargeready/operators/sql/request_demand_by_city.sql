-- Reference result of the request demand by city query.
SELECT c.city, c.requests, s.city IS NOT NULL AS matched, s.readiness_score, m.median_budget
FROM (SELECT city, count(*) AS requests FROM requests GROUP BY city) c
LEFT JOIN scores s ON s.city = c.city
LEFT JOIN (
  SELECT city, min(budget) FILTER (WHERE cum * 2 >= n) AS median_budget
  FROM (SELECT city, budget,
          count(*) OVER (PARTITION BY city ORDER BY budget ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
          count(*) OVER (PARTITION BY city) AS n
        FROM requests WHERE budget IS NOT NULL) t
  GROUP BY city) m ON m.city IS NOT DISTINCT FROM c.city
