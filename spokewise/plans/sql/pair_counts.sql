SELECT start_station_id, end_station_id, count(*) AS ride_count FROM $valid_ride_pairs GROUP BY ALL
