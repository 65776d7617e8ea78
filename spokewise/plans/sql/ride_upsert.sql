WITH versions AS (
    SELECT rental_id, start_station_id, end_station_id, loaded_at AS updated_at, 'table' AS origin
    FROM rides
    UNION ALL
    SELECT rental_id, start_station_id, end_station_id, received_at, 'export'
    FROM $parsed_exports
    WHERE rental_id IS NOT NULL AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL
)
SELECT *
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY rental_id
    ORDER BY updated_at DESC, origin = 'export' DESC,
             start_station_id DESC NULLS LAST, end_station_id DESC NULLS LAST
) = 1
