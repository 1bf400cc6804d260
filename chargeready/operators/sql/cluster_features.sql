-- Reference result of the cluster features query.
SELECT city, CAST(station_count AS DOUBLE) AS f_station_count,
  coalesce(CAST(avg_power_kw AS DOUBLE), 0e0) AS f_avg_power_kw, CAST(ultrafast_count AS DOUBLE) AS f_ultrafast_count
FROM scores
