-- Reference result of the city category mix query.
SELECT city, charger_category, CAST(any_value(weight) AS INTEGER) AS weight, count(*) AS rows,
  count(*) / sum(count(*)) OVER (PARTITION BY city) AS share
FROM enriched GROUP BY city, charger_category
