WITH readings AS (
    SELECT station_id, epoch_us(reported_at) AS began, bikes_count > 0 AS stocked
    FROM $parsed_feed
    WHERE station_id IS NOT NULL AND reported_at IS NOT NULL AND bikes_count >= 0
    QUALIFY reading_id = max(reading_id) OVER (PARTITION BY station_id, reported_at)
), periods AS (
    SELECT *, lead(began) OVER (PARTITION BY station_id ORDER BY began) AS ended
    FROM readings
    QUALIFY ended IS NOT NULL
), clock_hours AS (
    SELECT *, unnest(range(floor(began / 36e8)::BIGINT, ceil(ended / 36e8)::BIGINT)) AS hour
    FROM periods
), pieces AS (
    SELECT station_id, stocked, ((hour % 24 + 24) % 24)::INT AS hour_of_day,
           least(ended, (hour + 1) * 3600000000) - greatest(began, hour * 3600000000) AS micros
    FROM clock_hours
), held AS (
    SELECT station_id, hour_of_day,
           coalesce(sum(micros) FILTER (stocked), 0) / 36e8 AS stocked_hours,
           coalesce(sum(micros) FILTER (NOT stocked), 0) / 36e8 AS empty_hours
    FROM pieces
    GROUP BY ALL
), served AS (
    SELECT station_id, hour(make_timestamp(epoch_us(start_date))) AS hour_of_day, count(*) AS rides
    FROM rides
    JOIN periods ON station_id = start_station_id
                AND epoch_us(start_date) >= began AND epoch_us(start_date) < ended
    WHERE stocked
    GROUP BY ALL
)
SELECT held.*, coalesce(rides, 0) AS served_rides,
       served_rides * empty_hours / nullif(stocked_hours, 0) AS lost_rides
FROM held LEFT JOIN served USING (station_id, hour_of_day)
