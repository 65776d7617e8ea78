SELECT start_station_id, end_station_id, count(*) AS ride_count FROM $moving_ride_pairs GROUP BY ALL
