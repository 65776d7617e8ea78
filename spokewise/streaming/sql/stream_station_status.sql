SELECT station_id, reported_at, latitude, longitude, station_name, bikes_count, empty_docks
FROM $usable_feed
WHERE reported_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY reported_at DESC, reading_id DESC) = 1
