SELECT 'easy' AS task, line_number, value FROM $published_preview
UNION ALL
SELECT 'hard', (row_number() OVER (ORDER BY start_station_id, end_station_id))::INTEGER AS number,
       value
FROM $ride_distance_report
QUALIFY number <= 5
