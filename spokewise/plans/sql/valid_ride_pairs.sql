SELECT start_station_id, end_station_id
FROM rides
WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
