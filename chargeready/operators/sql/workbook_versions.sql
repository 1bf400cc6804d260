-- Reference result of the workbook versions query.
SELECT v.workbook, v.versions, v.first_received_at, v.last_received_at,
  coalesce(lr.latest_rows, 0) AS latest_rows, coalesce(ch.changed_rows, 0) AS changed_rows
FROM (SELECT workbook, count(DISTINCT received_at) AS versions, min(received_at) AS first_received_at,
        max(received_at) AS last_received_at FROM charger_register GROUP BY workbook) v
LEFT JOIN (
  SELECT s.workbook, count(DISTINCT s.sheet_row) AS latest_rows
  FROM charger_register s JOIN (SELECT workbook, max(received_at) AS m FROM charger_register GROUP BY workbook) l
    ON s.workbook = l.workbook AND s.received_at = l.m
  GROUP BY s.workbook) lr ON lr.workbook = v.workbook
LEFT JOIN (
  SELECT c.workbook, count(DISTINCT c.sheet_row) AS changed_rows
  FROM (SELECT s.* FROM charger_register s JOIN (
          SELECT workbook, received_at, dense_rank() OVER (PARTITION BY workbook ORDER BY received_at DESC) AS vr
          FROM (SELECT DISTINCT workbook, received_at FROM charger_register)) r
        ON s.workbook = r.workbook AND s.received_at = r.received_at WHERE r.vr = 1) c
  JOIN (SELECT s.* FROM charger_register s JOIN (
          SELECT workbook, received_at, dense_rank() OVER (PARTITION BY workbook ORDER BY received_at DESC) AS vr
          FROM (SELECT DISTINCT workbook, received_at FROM charger_register)) r
        ON s.workbook = r.workbook AND s.received_at = r.received_at WHERE r.vr = 2) p
    ON c.workbook = p.workbook AND c.sheet_row = p.sheet_row
  WHERE c.station_name IS DISTINCT FROM p.station_name OR c.charger_type IS DISTINCT FROM p.charger_type
     OR c.address IS DISTINCT FROM p.address OR c.operator IS DISTINCT FROM p.operator
     OR c.latitude IS DISTINCT FROM p.latitude OR c.longitude IS DISTINCT FROM p.longitude
  GROUP BY c.workbook) ch ON ch.workbook = v.workbook
