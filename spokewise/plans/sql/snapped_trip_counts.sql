-- Points within 250 m of each other are less than 0.0025 degrees of latitude apart.
WITH trips AS MATERIALIZED (
    SELECT DISTINCT trip_id, start_latitude, start_longitude, end_latitude, end_longitude,
           distance_km
    FROM gps_trips
    JOIN $trip_distances USING (trip_id)
    WHERE distance_km IS NOT NULL
), ends AS (
    SELECT trip_id, true AS is_start, start_latitude, start_longitude FROM trips
    UNION ALL
    SELECT trip_id, false, end_latitude, end_longitude FROM trips
), lines AS (
    SELECT ends.*, station_id, latitude AS end_latitude, longitude AS end_longitude
    FROM ends
    JOIN $station_locations ON latitude BETWEEN start_latitude - 0.0025 AND start_latitude + 0.0025
    WHERE abs(sin(radians(longitude % 360 - start_longitude % 360))) * cos(radians(latitude))
          < radians(0.0025)
), nearest AS (
    SELECT trip_id,
           first(station_id ORDER BY distance_km, station_id) FILTER (is_start) AS start_station_id,
           first(station_id ORDER BY distance_km, station_id) FILTER (NOT is_start)
               AS end_station_id
    FROM $measured_lines
    WHERE distance_km <= 0.25
    GROUP BY ALL
)
SELECT start_station_id, end_station_id, count(*) AS trip_count, sum(distance_km) AS total_distance
FROM nearest
JOIN trips USING (trip_id)
WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
GROUP BY ALL
