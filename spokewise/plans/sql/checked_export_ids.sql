SELECT line_id, start_station_id, end_station_id FROM $parsed_exports
