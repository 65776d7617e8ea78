WITH RECURSIVE ends AS (
    SELECT DISTINCT trip_id, floor(1000 * end_latitude)::INTEGER AS y,
           floor(1000 * end_longitude)::INTEGER AS x
    FROM gps_trips
    WHERE abs(end_latitude) <= 90 AND abs(end_longitude) <= 180
      AND isfinite(end_latitude + end_longitude)
), dense AS (
    SELECT y, x, count(*) AS trips
    FROM ends
    GROUP BY ALL
    HAVING trips >= 3 AND trips >= (SELECT count(*) FROM ends) / 5000
), reached AS (
    SELECT y, x, y AS from_y, x AS from_x FROM dense
    UNION
    SELECT d.y, d.x, from_y, from_x
    FROM reached r
    JOIN dense d ON d.y BETWEEN r.y - 1 AND r.y + 1 AND d.x BETWEEN r.x - 1 AND r.x + 1
), labelled AS (
    SELECT y, x, min([from_y, from_x]) AS smallest FROM reached GROUP BY ALL
)
SELECT smallest[1] AS cell_y, smallest[2] AS cell_x, count(*) AS cell_count,
       sum(trips)::BIGINT AS trip_count
FROM labelled
JOIN dense USING (y, x)
GROUP BY ALL
