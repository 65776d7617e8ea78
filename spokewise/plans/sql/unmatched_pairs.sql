SELECT start_station_id, end_station_id, count(*) AS ride_count, outcome AS reason
FROM $ride_outcomes
WHERE outcome IN ('missing_start', 'missing_end', 'bad_coordinates')
GROUP BY ALL
