-- Reference result of the register ingest query.
SELECT workbook, sheet_row, station_name, charger_type, address, operator, latitude, longitude, received_at FROM stations
