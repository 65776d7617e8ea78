SELECT printf('%d,%d,%d', start_station_id, end_station_id, count(*)) AS value
FROM $parsed_exports
WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
GROUP BY start_station_id, end_station_id
