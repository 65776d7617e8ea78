WITH gaps AS (
    SELECT bike_id, end_station_id AS from_station_id,
           lead(start_station_id) OVER (PARTITION BY bike_id ORDER BY start_date, rental_id)
               AS to_station_id
    FROM $current_rentals
    WHERE bike_id IS NOT NULL AND start_date IS NOT NULL
), lines AS (
    SELECT from_station_id, to_station_id, count(*) AS move_count,
           count(DISTINCT bike_id) AS bike_count,
           s.latitude AS start_latitude, s.longitude AS start_longitude,
           e.latitude AS end_latitude, e.longitude AS end_longitude
    FROM gaps
    LEFT JOIN $station_locations s ON s.station_id = from_station_id
    LEFT JOIN $station_locations e ON e.station_id = to_station_id
    WHERE from_station_id <> to_station_id
    GROUP BY ALL
)
SELECT from_station_id, to_station_id, move_count, bike_count,
       move_count * distance_km AS total_distance
FROM $measured_lines
