WITH readings AS (
    SELECT station_id, reported_at,
           CASE WHEN bikes_count = 0 AND empty_docks = 0 THEN 'offline'
                WHEN bikes_count = 0 THEN 'empty'
                WHEN empty_docks = 0 THEN 'full'
                ELSE 'normal' END AS state
    FROM $parsed_feed
    WHERE station_id IS NOT NULL AND reported_at IS NOT NULL
      AND bikes_count >= 0 AND empty_docks >= 0
    QUALIFY reading_id = max(reading_id) OVER (PARTITION BY station_id, reported_at)
), numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY station_id ORDER BY reported_at)
               - row_number() OVER (PARTITION BY station_id, state ORDER BY reported_at) AS run
    FROM readings
), runs AS (
    SELECT station_id, min(reported_at) AS began_at, state, count(*) AS reading_count
    FROM numbered
    GROUP BY station_id, state, run
)
SELECT station_id, began_at,
       lead(began_at) OVER (PARTITION BY station_id ORDER BY began_at) AS ended_at,
       state, reading_count
FROM runs
QUALIFY state <> 'normal'
