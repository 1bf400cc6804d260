-- Reference result of the station count bounds query.
SELECT min(station_count) AS min_station_count, max(station_count) AS max_station_count FROM profile
