SELECT start_station_id, end_station_id, ride_count, total_distance FROM $pair_distance_table
