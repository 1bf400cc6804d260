-- Reference result of the coordinate issues query.
SELECT workbook, received_at, count(*) AS rows,
  count(*) FILTER (WHERE m) AS missing_position,
  count(*) FILTER (WHERE NOT m AND z) AS zero_position,
  count(*) FILTER (WHERE NOT m AND NOT z AND abs(latitude) > 90 AND abs(longitude) <= 90) AS swapped_position,
  count(*) FILTER (WHERE NOT m AND NOT z AND NOT (abs(latitude) > 90 AND abs(longitude) <= 90)
                   AND (abs(latitude) > 90 OR abs(longitude) > 180)) AS out_of_range
FROM (
  SELECT *, (latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude)) AS m,
    coalesce(latitude = 0 OR longitude = 0, false) AS z
  FROM stations) s
GROUP BY workbook, received_at
