WITH counted AS $valid_ride_pairs, ids AS (
    SELECT id AS station_id FROM stations WHERE id IS NOT NULL
    UNION SELECT start_station_id FROM counted
    UNION SELECT end_station_id FROM counted
), flows AS (
    SELECT station_id,
           (SELECT count(*) FROM counted WHERE start_station_id = station_id) AS departures,
           (SELECT count(*) FROM counted WHERE end_station_id = station_id) AS arrivals,
           (SELECT count(*) FROM counted
            WHERE start_station_id = station_id AND end_station_id = station_id) AS round_trips
    FROM ids
)
SELECT *, arrivals - departures AS net_inflow,
       (SELECT count(DISTINCT end_station_id) FROM counted
        WHERE start_station_id = station_id AND end_station_id <> station_id) AS destinations,
       EXISTS (FROM stations WHERE id = station_id) AS listed
FROM flows
