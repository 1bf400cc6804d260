-- Reference result of the standardize features query.
SELECT city,
  coalesce((f1 - avg(f1) OVER ()) / nullif(stddev_pop(f1) OVER (), 0), 0e0) AS z_station_count,
  coalesce((f2 - avg(f2) OVER ()) / nullif(stddev_pop(f2) OVER (), 0), 0e0) AS z_avg_power_kw,
  coalesce((f3 - avg(f3) OVER ()) / nullif(stddev_pop(f3) OVER (), 0), 0e0) AS z_ultrafast_count
FROM (SELECT city, CAST(station_count AS DOUBLE) AS f1, coalesce(CAST(avg_power_kw AS DOUBLE), 0e0) AS f2,
        CAST(ultrafast_count AS DOUBLE) AS f3 FROM scores) f
