-- Reference result of the extract power kw query.
SELECT DISTINCT workbook, sheet_row, received_at, charger_type, power_kw FROM enriched
