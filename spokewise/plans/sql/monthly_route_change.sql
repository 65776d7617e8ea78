WITH counts AS (
    SELECT date_trunc('month', started) AS first_day, start_station_id, end_station_id,
           count(*) AS rides
    FROM $dated_rides
    WHERE started IS NOT NULL
    GROUP BY ALL
), shifted AS (
    SELECT * REPLACE (first_day + INTERVAL 1 MONTH AS first_day) FROM counts
), changes AS (
    SELECT first_day, start_station_id, end_station_id, coalesce(counts.rides, 0) AS ride_count,
           coalesce(shifted.rides, 0) AS previous_count, ride_count - previous_count AS ride_change
    FROM counts
    FULL JOIN shifted USING (first_day, start_station_id, end_station_id)
)
SELECT strftime(first_day, '%Y-%m') AS ride_month,
       (row_number() OVER (
           PARTITION BY first_day ORDER BY abs(ride_change) DESC, start_station_id, end_station_id
       ))::INTEGER AS change_rank,
       * EXCLUDE (first_day)
FROM changes
WHERE ride_change <> 0
  AND first_day IN (SELECT first_day FROM counts) AND first_day IN (SELECT first_day FROM shifted)
QUALIFY change_rank <= 50
