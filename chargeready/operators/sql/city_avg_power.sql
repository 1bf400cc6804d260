-- Reference result of the city avg power query.
SELECT city, avg(power_kw) AS avg_power_kw FROM enriched GROUP BY city
