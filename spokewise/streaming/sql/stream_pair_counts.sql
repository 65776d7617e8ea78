SELECT start_station_id, end_station_id, count(*) AS ride_count,
       max(received_at) AS last_received_at
FROM $parsed_exports
WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
GROUP BY ALL
