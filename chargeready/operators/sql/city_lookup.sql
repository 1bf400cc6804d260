-- Reference result of the city lookup query.
SELECT city, station_count, avg_power_kw, ultrafast_count, infra_score, quality_score, readiness_score FROM scores WHERE city = 'Jakarta'
