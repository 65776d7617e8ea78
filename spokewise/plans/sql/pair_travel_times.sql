WITH times AS (
    SELECT start_station_id, end_station_id, count(*) AS n,
           list(duration ORDER BY duration) AS sorted
    FROM rides
    WHERE start_station_id <> end_station_id AND duration > 0
    GROUP BY ALL
)
SELECT start_station_id, end_station_id, n AS ride_count, sorted[(n + 1) // 2] AS median_seconds,
       sorted[(9 * n + 9) // 10] AS p90_seconds, 3600 * distance_km / median_seconds AS speed_kmh
FROM times
JOIN $ridden_pairs USING (start_station_id, end_station_id)
