WITH days AS (
    SELECT ride_day, count(*) AS ride_count, sum(distance_km) AS total_distance
    FROM $measured_rides
    WHERE ride_day IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       (SELECT sum(total_distance) / 7 FROM days
        WHERE ride_day BETWEEN d.ride_day - 6 AND d.ride_day) AS week_average_km,
       (SELECT sum(total_distance) FROM days WHERE ride_day <= d.ride_day) AS running_km
FROM days d
