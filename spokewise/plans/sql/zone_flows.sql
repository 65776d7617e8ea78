WITH wrapped AS (
    SELECT *, [x - 360 * (x >= 180)::INTEGER + 360 * (x < -180)::INTEGER
               FOR x IN [start_longitude % 360, end_longitude % 360]] AS longitudes
    FROM $pair_distance_table
)
SELECT floor(100 * start_latitude)::INTEGER AS start_y,
       floor(100 * longitudes[1])::INTEGER AS start_x,
       floor(100 * end_latitude)::INTEGER AS end_y,
       floor(100 * longitudes[2])::INTEGER AS end_x,
       count(*) AS pair_count, sum(ride_count)::BIGINT AS ride_count,
       sum(total_distance) AS total_distance
FROM wrapped
GROUP BY ALL
