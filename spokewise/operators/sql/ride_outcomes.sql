-- Each ride row with the first reason for which the distance report drops it, or 'measured'.
WITH known AS (
    SELECT id, bool_or(abs(latitude) <= 90 AND isfinite(latitude + longitude)) AS located
    FROM stations
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY id
)
SELECT rides.*,
       CASE WHEN start_station_id IS NULL OR end_station_id IS NULL THEN 'null_id'
            WHEN start_station_id = end_station_id THEN 'same_station'
            WHEN s.id IS NULL THEN 'missing_start'
            WHEN e.id IS NULL THEN 'missing_end'
            WHEN NOT (s.located AND e.located) THEN 'bad_coordinates'
            ELSE 'measured' END AS outcome
FROM rides
LEFT JOIN known s ON s.id = start_station_id
LEFT JOIN known e ON e.id = end_station_id
