SELECT line_id, rental_id, count(*) AS match_count,
       count(*) FILTER (r.start_station_id IS DISTINCT FROM e.start_station_id
                        OR r.end_station_id IS DISTINCT FROM e.end_station_id) AS conflict_count
FROM $parsed_exports e
JOIN rides r USING (rental_id)
WHERE e.start_station_id IS NOT NULL AND e.end_station_id IS NOT NULL
  AND abs(epoch_us(loaded_at) - epoch_us(received_at)) <= 168 * 3600e6
GROUP BY ALL
