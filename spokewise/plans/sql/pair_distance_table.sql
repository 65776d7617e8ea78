SELECT start_station_id, end_station_id, start_latitude, start_longitude, end_latitude,
       end_longitude, ride_count, distance_km, ride_count * distance_km AS total_distance
FROM $ridden_pairs
WHERE start_station_id <> end_station_id AND distance_km IS NOT NULL
