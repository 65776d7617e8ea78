WITH locations AS (
    SELECT station_id,
           coalesce(fed.latitude, listed.latitude) AS y,
           coalesce(fed.longitude, listed.longitude) AS x,
           y IS DISTINCT FROM listed.latitude OR x IS DISTINCT FROM listed.longitude AS changed
    FROM $station_locations listed
    FULL JOIN $stream_station_status fed USING (station_id)
), lines AS (
    SELECT start_station_id, end_station_id, ride_count, ride_count * distance_km AS old_total,
           s.y AS start_latitude, s.x AS start_longitude, e.y AS end_latitude, e.x AS end_longitude
    FROM $ridden_pairs
    JOIN locations s ON s.station_id = start_station_id
    JOIN locations e ON e.station_id = end_station_id
    WHERE start_station_id <> end_station_id AND (s.changed OR e.changed)
)
SELECT start_station_id, end_station_id, ride_count, old_total,
       ride_count * distance_km AS new_total
FROM $measured_lines
