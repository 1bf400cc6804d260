-- Reference result of the city profile query.
SELECT city, station_count, avg_power_kw, ultrafast_count FROM profile
