SELECT least(start_station_id, end_station_id) AS station_a,
       greatest(start_station_id, end_station_id) AS station_b,
       count(*) FILTER (start_station_id < end_station_id) AS rides_ab,
       count(*) FILTER (start_station_id > end_station_id) AS rides_ba,
       (rides_ab - rides_ba) / count(*) AS imbalance
FROM $moving_ride_pairs
GROUP BY station_a, station_b
