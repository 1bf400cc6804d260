-- Reference result of the readiness leaderboard query.
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY readiness_score DESC, city) AS INTEGER) AS position,
    city, readiness_score, infra_score, quality_score, station_count
  FROM scores WHERE readiness_score IS NOT NULL) t
WHERE position <= 10
