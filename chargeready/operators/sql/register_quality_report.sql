-- Reference result of the register quality report query.
SELECT workbook, received_at, count(*) AS rows,
  count(*) FILTER (WHERE station_name IS NULL) AS missing_name,
  count(*) FILTER (WHERE charger_type IS NULL) AS missing_type,
  count(*) FILTER (WHERE address IS NULL) AS missing_address,
  CAST(sum(CAST(raw_station_name IS NOT NULL AND station_name IS NULL AS INTEGER)
         + CAST(raw_charger_type IS NOT NULL AND charger_type IS NULL AS INTEGER)
         + CAST(raw_address IS NOT NULL AND address IS NULL AS INTEGER)
         + CAST(raw_operator IS NOT NULL AND operator IS NULL AS INTEGER)) AS BIGINT) AS placeholder_cells,
  count(*) FILTER (WHERE charger_type IS NOT NULL AND power_kw IS NULL) AS no_power,
  count(*) FILTER (WHERE charger_type IS NOT NULL AND charger_category IS NULL) AS no_category,
  count(*) FILTER (WHERE city = 'Lainnya') AS other_city,
  count(*) - count(DISTINCT sheet_row) AS copy_rows
FROM enriched GROUP BY workbook, received_at
