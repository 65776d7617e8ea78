WITH records AS (
    SELECT 'stations' AS source, id AS station_id, latitude, longitude FROM stations
    UNION ALL
    SELECT 'station_feed', station_id, latitude, longitude FROM $parsed_feed
)
SELECT * FROM records WHERE station_id IS NOT NULL AND latitude + longitude IS NOT NULL
