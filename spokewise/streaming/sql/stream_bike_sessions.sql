WITH starts AS (
    SELECT bike_id, start_date,
           epoch_us(start_date)
               - epoch_us(lag(start_date) OVER (PARTITION BY bike_id ORDER BY start_date)) AS pause
    FROM rides
    WHERE bike_id IS NOT NULL AND start_date IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 3600e6) OVER (PARTITION BY bike_id ORDER BY start_date) AS n
    FROM starts
)
SELECT bike_id, min(start_date) AS first_start, max(start_date) AS last_start,
       count(*) AS ride_count
FROM numbered
GROUP BY bike_id, n
