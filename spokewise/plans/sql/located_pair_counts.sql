SELECT p.*, s.latitude AS start_latitude, s.longitude AS start_longitude,
       e.latitude AS end_latitude, e.longitude AS end_longitude
FROM $moving_pair_counts p
JOIN $station_locations s ON s.station_id = start_station_id
JOIN $station_locations e ON e.station_id = end_station_id
