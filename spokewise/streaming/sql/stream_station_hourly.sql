SELECT start_station_id, to_timestamp(epoch(date_trunc('hour', started))) AS hour_start,
       count(*) AS departures,
       count(*) FILTER (epoch_us(loaded_at) - epoch_us(start_date) > 7200e6) AS late_rides
FROM $dated_rides
WHERE started IS NOT NULL
GROUP BY ALL
