-- Reference result of the register upsert query.
SELECT DISTINCT s.workbook, s.sheet_row, s.station_name, s.charger_type, s.address, s.operator, s.latitude, s.longitude, s.received_at
FROM stations s
JOIN (SELECT workbook, max(received_at) AS received_at FROM stations GROUP BY workbook) l
  ON s.workbook = l.workbook AND s.received_at = l.received_at
