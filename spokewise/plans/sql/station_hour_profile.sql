WITH counted AS $dated_rides, events AS (
    SELECT start_station_id AS station_id, started AS moment, true AS departs FROM counted
    UNION ALL
    SELECT end_station_id, ended, false FROM counted
), hours AS (
    SELECT station_id, isodow(moment)::INTEGER AS iso_weekday, hour(moment)::INTEGER AS hour_of_day,
           count(*) FILTER (departs) AS departures, count(*) FILTER (NOT departs) AS arrivals
    FROM events
    WHERE moment IS NOT NULL
    GROUP BY ALL
)
SELECT *, (departures + arrivals) / sum(departures + arrivals) OVER (PARTITION BY station_id)
              AS activity_share
FROM hours
