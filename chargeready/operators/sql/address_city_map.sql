-- Reference result of the address city map query.
SELECT address, any_value(city) AS city, any_value(rule) AS rule, count(*) AS rows FROM enriched GROUP BY address
