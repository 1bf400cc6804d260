-- Reference result of the city by admin prefix query.
SELECT DISTINCT address, {{title:prefix_raw}} AS prefix_city FROM enriched WHERE address IS NOT NULL
