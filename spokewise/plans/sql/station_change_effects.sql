-- Points within 0.5 km of each other are less than 0.005 degrees of latitude apart.
WITH changes AS (
    SELECT id AS station_id, 'opened' AS change_type, min(install_date) AS change_day
    FROM stations GROUP BY id
    UNION ALL
    SELECT id, 'closed', max(removal_date) FROM stations GROUP BY id
), lines AS (
    SELECT s.station_id, e.station_id AS start_station_id,
           s.latitude AS start_latitude, s.longitude AS start_longitude,
           e.latitude AS end_latitude, e.longitude AS end_longitude
    FROM $station_locations s
    JOIN $station_locations e ON e.latitude BETWEEN s.latitude - 0.005 AND s.latitude + 0.005
    WHERE abs(sin(radians(s.longitude % 360 - e.longitude % 360))) * cos(radians(s.latitude))
          < radians(0.005)
), departures AS (
    SELECT c.*, ride_day >= change_day AS is_after,
           CASE WHEN r.start_station_id = c.station_id THEN 'own'
                WHEN distance_km <= 0.5 THEN 'nearby'
                ELSE 'rest' END AS place
    FROM changes c
    SEMI JOIN $station_locations USING (station_id)
    JOIN $dated_rides r ON ride_day >= change_day - 14 AND ride_day < change_day + 14
    LEFT JOIN $measured_lines m
           ON m.station_id = c.station_id AND m.start_station_id = r.start_station_id
), counted AS (
    SELECT station_id, change_type, change_day,
           count(*) FILTER (place = 'own' AND NOT is_after) AS own_before,
           count(*) FILTER (place = 'own' AND is_after) AS own_after,
           count(*) FILTER (place = 'nearby' AND NOT is_after) AS nearby_before,
           count(*) FILTER (place = 'nearby' AND is_after) AS nearby_after,
           count(*) FILTER (place = 'rest' AND is_after)
               / nullif(count(*) FILTER (place = 'rest' AND NOT is_after), 0) AS trend
    FROM departures
    GROUP BY station_id, change_type, change_day
    HAVING bool_or(is_after) AND bool_or(NOT is_after)
)
SELECT *, (own_after + nearby_after) / nullif(trend * (own_before + nearby_before), 0) AS lift
FROM counted
