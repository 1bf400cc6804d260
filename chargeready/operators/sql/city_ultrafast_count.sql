-- Reference result of the city ultrafast count query.
SELECT city, count(CASE WHEN charger_category = 'ultrafast' THEN 1 END) AS ultrafast_count FROM enriched GROUP BY city
