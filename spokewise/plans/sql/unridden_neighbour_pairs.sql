-- Points within 1 km of each other are less than 0.01 degrees of latitude apart.
WITH counts AS $pair_counts, lines AS (
    SELECT s.station_id AS start_station_id, e.station_id AS end_station_id,
           s.latitude AS start_latitude, s.longitude AS start_longitude,
           e.latitude AS end_latitude, e.longitude AS end_longitude
    FROM $station_locations s
    JOIN $station_locations e ON e.latitude BETWEEN s.latitude - 0.01 AND s.latitude + 0.01
    WHERE s.station_id <> e.station_id
      AND abs(sin(radians(s.longitude % 360 - e.longitude % 360))) * cos(radians(s.latitude))
          < radians(0.01)
)
SELECT m.start_station_id, m.end_station_id, distance_km,
       coalesce(back.ride_count, 0) AS reverse_rides
FROM $measured_lines m
ANTI JOIN counts USING (start_station_id, end_station_id)
LEFT JOIN counts back
       ON back.start_station_id = m.end_station_id AND back.end_station_id = m.start_station_id
WHERE distance_km <= 1
