-- Reference result of the infra score query.
SELECT city, station_count, infra_score FROM scores
