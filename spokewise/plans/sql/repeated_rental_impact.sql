WITH kept AS (
    SELECT start_station_id, end_station_id, count(*) AS rentals FROM $current_rentals GROUP BY ALL
)
SELECT start_station_id, end_station_id, ride_count AS reported_count,
       coalesce(rentals, 0) AS current_count, reported_count - current_count AS excess
FROM $pair_counts
LEFT JOIN kept USING (start_station_id, end_station_id)
WHERE excess <> 0
