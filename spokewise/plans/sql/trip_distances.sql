WITH lines AS (
    SELECT DISTINCT trip_id, start_latitude, start_longitude, end_latitude, end_longitude
    FROM gps_trips
)
SELECT trip_id, distance_km FROM $measured_lines
