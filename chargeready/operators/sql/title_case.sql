-- Reference result of the title case query.
SELECT DISTINCT address, {{title:lower(address)}} AS titled FROM stations WHERE address IS NOT NULL
