-- Reference result of the enrich stations query.
SELECT workbook, sheet_row, station_name, charger_type, address, operator, latitude, longitude, received_at, power_kw, charger_category, city FROM enriched
