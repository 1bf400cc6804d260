-- Reference result of the city quality score query.
SELECT city, round_even(avg(weight) / 8e0 * 100 * 10, 0) / 10 AS quality_score FROM enriched GROUP BY city
