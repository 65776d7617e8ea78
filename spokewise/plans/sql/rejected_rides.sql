SELECT line_id,
       CASE WHEN record IS NULL THEN 'malformed'
            WHEN coalesce(json_type(record, '/start_station_id'), 'NULL') = 'NULL'
              OR coalesce(json_type(record, '/end_station_id'), 'NULL') = 'NULL' THEN 'null_id'
            WHEN start_station_id IS NULL OR end_station_id IS NULL THEN 'non_integer_id'
            WHEN start_station_id = end_station_id THEN 'same_station' END AS reason,
       payload
FROM $parsed_exports
WHERE reason IS NOT NULL
