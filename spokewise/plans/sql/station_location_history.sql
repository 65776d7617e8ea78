WITH readings AS (
    SELECT *
    FROM $usable_feed
    WHERE reported_at IS NOT NULL
    QUALIFY reading_id = max(reading_id) OVER (PARTITION BY station_id, reported_at)
), moves AS (
    SELECT *
    FROM readings
    QUALIFY [latitude, longitude] IS DISTINCT FROM
            lag([latitude, longitude]) OVER (PARTITION BY station_id ORDER BY reported_at)
)
SELECT station_id, reported_at AS valid_from,
       lead(reported_at) OVER (PARTITION BY station_id ORDER BY reported_at) AS valid_to,
       latitude, longitude
FROM moves
