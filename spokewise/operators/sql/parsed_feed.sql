-- Each feed record with its id and coordinates as numbers, or null where they do not parse.
WITH grammar AS (
    SELECT *, '(?i) *[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity) *' AS number
    FROM station_feed
)
SELECT * EXCLUDE (id, latitude, longitude, number),
       CASE WHEN regexp_full_match(id, ' *[+-]?\d+ *')
            THEN try_cast(id AS BIGINT) END AS station_id,
       CASE WHEN regexp_full_match(latitude, number)
            THEN try_cast(latitude AS DOUBLE) END AS latitude,
       CASE WHEN regexp_full_match(longitude, number)
            THEN try_cast(longitude AS DOUBLE) END AS longitude
FROM grammar
