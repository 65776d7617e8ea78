-- Each ride row between two different located stations, with its length.
SELECT r.*, distance_km
FROM $dated_rides r
JOIN $pair_distance_table USING (start_station_id, end_station_id)
