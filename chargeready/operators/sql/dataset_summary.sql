-- Reference result of the dataset summary query.
SELECT (SELECT count(*) FROM charger_register) AS station_rows,
  (SELECT count(*) FROM profile) AS city_count, (SELECT count(*) FROM ev_catalog) AS model_count
