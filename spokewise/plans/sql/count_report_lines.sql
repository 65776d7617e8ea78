SELECT printf('%d,%d,%d', start_station_id, end_station_id, ride_count) AS value FROM $pair_counts
