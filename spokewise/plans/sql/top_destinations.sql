SELECT start_station_id,
       (row_number() OVER (PARTITION BY start_station_id ORDER BY ride_count DESC, end_station_id)
       )::INTEGER AS destination_rank,
       end_station_id, ride_count,
       ride_count / sum(ride_count) OVER (PARTITION BY start_station_id) AS share
FROM $moving_pair_counts
QUALIFY destination_rank <= 3
