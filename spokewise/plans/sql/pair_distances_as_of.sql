WITH readings AS (
    SELECT *
    FROM $usable_feed
    WHERE reported_at IS NOT NULL
    QUALIFY reading_id = max(reading_id) OVER (PARTITION BY station_id, reported_at)
), lines AS (
    SELECT start_station_id, end_station_id,
           s.latitude AS start_latitude, s.longitude AS start_longitude,
           e.latitude AS end_latitude, e.longitude AS end_longitude
    FROM rides
    ASOF JOIN readings s ON s.station_id = start_station_id AND start_date >= s.reported_at
    ASOF JOIN readings e ON e.station_id = end_station_id AND start_date >= e.reported_at
    WHERE start_station_id <> end_station_id
)
SELECT start_station_id, end_station_id, count(*) AS ride_count, sum(distance_km) AS total_distance
FROM $measured_lines
GROUP BY ALL
