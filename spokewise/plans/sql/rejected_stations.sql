SELECT reading_id,
       CASE WHEN raw.id IS NULL OR raw.latitude IS NULL OR raw.longitude IS NULL THEN 'null_field'
            WHEN station_id IS NULL OR p.latitude IS NULL OR p.longitude IS NULL
                THEN 'unparsable_field'
            WHEN NOT (abs(p.latitude) <= 90 AND isfinite(p.longitude)) THEN 'bad_coordinates'
       END AS reason,
       raw.id, raw.latitude, raw.longitude
FROM station_feed raw
JOIN $parsed_feed p USING (reading_id)
WHERE reason IS NOT NULL
