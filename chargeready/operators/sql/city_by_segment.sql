-- Reference result of the city by segment query.
SELECT DISTINCT address, {{title:segment_raw}} AS segment_city FROM enriched WHERE address IS NOT NULL
