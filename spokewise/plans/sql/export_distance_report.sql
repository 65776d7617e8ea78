WITH lookup AS $station_lookup, lines AS (
    SELECT start_station_id, end_station_id, count(*) AS ride_count,
           s.latitude AS start_latitude, s.longitude AS start_longitude,
           e.latitude AS end_latitude, e.longitude AS end_longitude
    FROM $parsed_exports
    JOIN lookup s ON s.station_id = start_station_id
    JOIN lookup e ON e.station_id = end_station_id
    WHERE start_station_id <> end_station_id
    GROUP BY ALL
)
SELECT start_station_id, end_station_id, ride_count,
       printf('%.6f', ride_count * distance_km)::DOUBLE AS total_distance
FROM $measured_lines
