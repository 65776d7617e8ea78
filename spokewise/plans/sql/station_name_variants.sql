WITH mentions AS (
    SELECT start_station_id AS station_id, start_station_name AS name, start_date FROM rides
    UNION ALL
    SELECT end_station_id, end_station_name, start_date FROM rides
), names AS (
    SELECT station_id,
           replace(trim(regexp_replace(lower(name), '[[:space:]]+', ' ', 'g'), ' '), ' ,', ',')
               AS clean_name,
           count(*) AS mentions, min(start_date) AS first_seen, max(start_date) AS last_seen
    FROM mentions
    WHERE station_id IS NOT NULL AND clean_name <> ''
    GROUP BY ALL
)
SELECT *,
       row_number() OVER (PARTITION BY station_id ORDER BY mentions DESC, clean_name) = 1 AS is_main
FROM names
