-- Reference result of the extract category query.
SELECT DISTINCT workbook, sheet_row, received_at, charger_type, charger_category FROM enriched
