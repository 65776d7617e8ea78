SELECT 'rides' AS source, rental_id AS record_id, outcome AS reason
FROM $ride_outcomes
WHERE outcome IN ('null_id', 'same_station')
UNION ALL
SELECT 'stations', id,
       CASE WHEN id IS NULL OR latitude IS NULL OR longitude IS NULL THEN 'null_field'
            WHEN NOT (abs(latitude) <= 90 AND isfinite(latitude + longitude)) THEN 'bad_coordinates'
       END AS reason
FROM stations
WHERE reason IS NOT NULL
