WITH RECURSIVE moving AS $moving_ride_pairs, partners AS (
    SELECT a, b
    FROM (FROM moving UNION ALL SELECT end_station_id, start_station_id FROM moving) flows (a, b)
    GROUP BY a, b
    QUALIFY row_number() OVER (PARTITION BY a ORDER BY count(*) DESC, b) <= 3
), links AS MATERIALIZED (
    SELECT a, b FROM partners INTERSECT SELECT b, a FROM partners
), reached AS (
    SELECT a AS station_id, a AS other FROM partners
    UNION
    SELECT station_id, b FROM reached JOIN links ON a = other
)
SELECT station_id, min(other) AS group_id, count(DISTINCT other) AS group_size
FROM reached
GROUP BY ALL
