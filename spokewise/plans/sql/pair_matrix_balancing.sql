WITH RECURSIVE fitted AS (
    SELECT 0 AS pass, p.*,
           (SELECT count(*) FROM rides WHERE start_station_id = p.start_station_id) AS departures,
           (SELECT count(*) FROM rides WHERE end_station_id = p.end_station_id) AS arrivals,
           ride_count::DOUBLE AS rides
    FROM $pair_counts p
    UNION ALL
    SELECT * REPLACE (
        pass + 1 AS pass,
        rides * departures / sum(rides) OVER (PARTITION BY start_station_id) AS rides
    )
    FROM (
        SELECT * REPLACE (rides * arrivals / sum(rides) OVER (PARTITION BY end_station_id) AS rides)
        FROM fitted
        WHERE pass < 20
    )
)
SELECT start_station_id, end_station_id, ride_count, rides AS balanced_count
FROM fitted
WHERE pass = 20
