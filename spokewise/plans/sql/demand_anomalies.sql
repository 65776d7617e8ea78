WITH counted AS (
    SELECT end_station_id AS station_id, ride_day FROM $dated_rides WHERE ride_day IS NOT NULL
), combinations AS (
    SELECT station_id, unnest((SELECT list(DISTINCT ride_day) FROM counted)) AS ride_day
    FROM (SELECT DISTINCT station_id FROM counted)
), observed AS (
    SELECT station_id, ride_day, count(counted.station_id) AS arrivals
    FROM combinations
    LEFT JOIN counted USING (station_id, ride_day)
    GROUP BY ALL
), compared AS (
    SELECT *, sum(arrivals) OVER (PARTITION BY station_id)
                  * sum(arrivals) OVER (PARTITION BY ride_day) / sum(arrivals) OVER () AS expected
    FROM observed
)
SELECT *, (arrivals - expected) / sqrt(expected + 1) AS score FROM compared WHERE abs(score) > 4
