-- Reference result of the city station count query.
SELECT city, count(station_name) AS station_count FROM enriched GROUP BY city
