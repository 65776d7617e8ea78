WITH described AS (
    SELECT ride_month AS month,
           CASE WHEN started IS NULL THEN 'unknown'
                WHEN isodow(started) > 5 THEN 'weekend' ELSE 'weekday' END AS day,
           coalesce(nullif(lower(trim(bike_model, ' ')), ''), 'unknown') AS model,
           distance_km
    FROM $measured_rides
)
SELECT coalesce(month, 'ALL') AS ride_month, coalesce(day, 'ALL') AS day_type,
       coalesce(model, 'ALL') AS bike_model, count(*) AS ride_count,
       sum(distance_km) AS total_distance
FROM described
GROUP BY CUBE (month, day, model)
HAVING count(*) > 0
