-- Reference result of the dropped cities query.
SELECT city, count(*) AS rows FROM enriched GROUP BY city HAVING count(station_name) = 0
