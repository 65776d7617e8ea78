-- Each ridden pair, round trips too, with its rides, and its locations and distance where known.
WITH lines AS (
    SELECT p.*, s.latitude AS start_latitude, s.longitude AS start_longitude,
           e.latitude AS end_latitude, e.longitude AS end_longitude
    FROM $pair_counts p
    LEFT JOIN $station_locations s ON s.station_id = start_station_id
    LEFT JOIN $station_locations e ON e.station_id = end_station_id
)
SELECT * FROM $measured_lines
