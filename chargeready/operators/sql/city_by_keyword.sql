-- Reference result of the city by keyword query.
SELECT DISTINCT address, kw_city AS keyword_city FROM enriched WHERE address IS NOT NULL
