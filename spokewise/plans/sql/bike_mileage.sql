WITH months AS (
    SELECT bike_id, ride_month, count(*) AS rental_count, count(distance_km) AS measured_count,
           coalesce(sum(distance_km), 0) AS month_km
    FROM $current_rentals
    LEFT JOIN $ridden_pairs USING (start_station_id, end_station_id)
    WHERE bike_id IS NOT NULL AND start_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(month_km) OVER (PARTITION BY bike_id ORDER BY ride_month) AS odometer_km FROM months
