-- Reference result of the city resolution rules query.
SELECT rule, count(*) AS rows, count(DISTINCT city) AS cities FROM enriched GROUP BY rule
