-- Reference result of the duplicate register rows query.
SELECT workbook, sheet_row, received_at, count(*) AS copies
FROM charger_register GROUP BY workbook, sheet_row, received_at HAVING count(*) > 1
