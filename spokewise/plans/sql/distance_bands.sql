WITH bands AS (
    SELECT least(floor(2 * distance_km), 40)::INTEGER AS band,
           count(DISTINCT (start_station_id, end_station_id)) AS pair_count,
           count(*) AS ride_count, sum(distance_km) AS total_distance
    FROM $measured_rides
    GROUP BY ALL
)
SELECT *, sum(ride_count) OVER (ORDER BY band) / sum(ride_count) OVER () AS cumulative_share
FROM bands
