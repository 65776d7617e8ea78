SELECT (row_number() OVER (ORDER BY start_station_id, end_station_id))::INTEGER AS line_number,
       printf('%d,%d,%d', start_station_id, end_station_id, ride_count) AS value
FROM $pair_counts
QUALIFY line_number <= 5
