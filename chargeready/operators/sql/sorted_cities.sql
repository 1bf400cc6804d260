-- Reference result of the sorted cities query.
SELECT CAST(row_number() OVER (ORDER BY city) AS INTEGER) AS position, city FROM profile
