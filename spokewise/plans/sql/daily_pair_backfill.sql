SELECT ride_day, start_station_id, end_station_id, count(*) AS ride_count,
       count(*) FILTER (loaded_at >= TIMESTAMPTZ '2024-03-01 00:00:00+00') AS added_rides
FROM $dated_rides
WHERE ride_day IS NOT NULL
GROUP BY ALL
