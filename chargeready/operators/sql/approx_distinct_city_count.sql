-- Reference result of the approx distinct city count query.
SELECT CAST(count(DISTINCT city) AS DOUBLE) AS city_count_estimate FROM enriched WHERE station_name IS NOT NULL
