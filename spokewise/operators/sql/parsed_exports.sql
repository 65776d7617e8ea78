-- Each exported record with its three ids where they are 64-bit JSON integers.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL)
              END AS record
    FROM ride_exports
)
SELECT *,
       CASE WHEN json_type(record, '/rental_id') LIKE '%BIGINT'
            THEN try_cast(record ->> '/rental_id' AS BIGINT) END AS rental_id,
       CASE WHEN json_type(record, '/start_station_id') LIKE '%BIGINT'
            THEN try_cast(record ->> '/start_station_id' AS BIGINT) END AS start_station_id,
       CASE WHEN json_type(record, '/end_station_id') LIKE '%BIGINT'
            THEN try_cast(record ->> '/end_station_id' AS BIGINT) END AS end_station_id
FROM objects
