-- Reference result of the best model share query.
SELECT model, price, source, count(*) AS requests, count(*) / sum(count(*)) OVER () AS share
FROM ranked WHERE rank = 1 GROUP BY model, price, source
