SELECT rental_id, start_station_id, end_station_id, bike_id, start_date, duration, ride_month,
       distance_km, CASE WHEN duration > 0 THEN 3600 * distance_km / duration END AS speed_kmh
FROM $current_rentals
JOIN $ridden_pairs USING (start_station_id, end_station_id)
