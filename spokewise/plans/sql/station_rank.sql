-- After 160 steps the error is below 0.85^160, or 5e-12.
WITH RECURSIVE edges AS MATERIALIZED (
    SELECT start_station_id AS station_id, end_station_id AS target,
           ride_count / sum(ride_count) OVER (PARTITION BY start_station_id) AS chance
    FROM $moving_pair_counts
), nodes AS MATERIALIZED (
    SELECT station_id FROM edges UNION SELECT target FROM edges
), moves AS MATERIALIZED (
    SELECT * FROM edges UNION ALL SELECT station_id, station_id, 0 FROM nodes
), walk AS (
    SELECT 0 AS step, station_id, 1 / count(*) OVER () AS score FROM nodes
    UNION ALL
    SELECT step + 1, target, ridden + (1 - sum(ridden) OVER ()) / count(*) OVER ()
    FROM (
        SELECT step, target, 0.85 * sum(score * chance) AS ridden
        FROM walk
        JOIN moves USING (station_id)
        WHERE step < 160
        GROUP BY ALL
    )
)
SELECT station_id, score FROM walk WHERE step = 160
