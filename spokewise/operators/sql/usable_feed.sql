-- The feed records that give a station a point on Earth.
SELECT *
FROM $parsed_feed
WHERE station_id IS NOT NULL AND abs(latitude) <= 90 AND isfinite(longitude)
