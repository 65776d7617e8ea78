SELECT start_station_id, end_station_id, ride_count,
       printf('%.6f', t.total_distance)::DOUBLE AS total_distance,
       printf('%d,%d,%d,%.6f', start_station_id, end_station_id, ride_count, t.total_distance)
           AS value
FROM $pair_totals t
