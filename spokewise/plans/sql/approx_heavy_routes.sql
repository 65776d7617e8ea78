SELECT start_station_id, end_station_id, ride_count AS ride_estimate,
       (sum(ride_count) OVER ())::BIGINT AS total_rides
FROM $pair_counts
QUALIFY ride_estimate >= total_rides / 1000
