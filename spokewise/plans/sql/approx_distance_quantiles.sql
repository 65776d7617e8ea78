WITH lengths AS (
    SELECT start_station_id, count(*) AS n, list(distance_km ORDER BY distance_km) AS km
    FROM $measured_rides
    GROUP BY ALL
)
SELECT start_station_id, n AS ride_count, km[(50 * n + 99) // 100] AS p50_km,
       km[(90 * n + 99) // 100] AS p90_km, km[(99 * n + 99) // 100] AS p99_km
FROM lengths
