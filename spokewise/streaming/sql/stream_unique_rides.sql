SELECT DISTINCT rental_id, start_station_id, end_station_id
FROM $parsed_exports
WHERE rental_id IS NOT NULL AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL
