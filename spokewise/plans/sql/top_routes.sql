SELECT (row_number() OVER (ORDER BY ride_count DESC, start_station_id, end_station_id))::INTEGER
           AS route_rank,
       start_station_id, end_station_id,
       (SELECT min(station_name) FROM stations WHERE id = start_station_id) AS start_name,
       (SELECT min(station_name) FROM stations WHERE id = end_station_id) AS end_name,
       ride_count, ride_count / sum(ride_count) OVER () AS share,
       ride_count * distance_km AS total_distance
FROM $ridden_pairs
WHERE start_station_id <> end_station_id
QUALIFY route_rank <= 100
