WITH timed AS (
    SELECT *, (epoch_us(end_date) - epoch_us(start_date)) / 1e6 AS t
    FROM $current_rentals
    LEFT JOIN $ridden_pairs USING (start_station_id, end_station_id)
)
SELECT rental_id,
       CASE WHEN t IS NULL THEN 'missing_time'
            WHEN t < 0 THEN 'ends_before_start'
            WHEN abs(duration - t) > 60 THEN 'duration_mismatch'
            WHEN t > 86400 THEN 'too_long'
            WHEN distance_km > 40 * t / 3600 THEN 'too_fast'
            WHEN start_station_id = end_station_id AND t < 60 THEN 'false_start' END AS reason
FROM timed
WHERE reason IS NOT NULL
