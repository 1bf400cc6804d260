-- Reference result of the stations in city query.
SELECT workbook, sheet_row, station_name, charger_type, address, operator, latitude, longitude, received_at, power_kw, charger_category, city FROM enriched WHERE city = 'Jakarta'
