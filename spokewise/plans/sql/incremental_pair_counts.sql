SELECT start_station_id, end_station_id, count(*) AS ride_count,
       count(DISTINCT date_trunc('month', make_timestamp(epoch_us(loaded_at)))) AS load_count,
       max(loaded_at) AS last_loaded_at
FROM $dated_rides
GROUP BY ALL
