-- Reference result of the city station names query.
SELECT city, count(*) AS station_count, count(DISTINCT station_name) AS distinct_names,
  count(*) - count(DISTINCT station_name) AS repeated_rows
FROM enriched WHERE station_name IS NOT NULL GROUP BY city
