SELECT reading_id, station_id, latitude, longitude
FROM $parsed_feed
WHERE station_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
