SELECT station_id,
       first(latitude ORDER BY latitude, longitude) AS latitude,
       first(longitude ORDER BY latitude, longitude) AS longitude,
       count(*) AS usable_rows,
       count(DISTINCT (latitude, longitude)) AS location_count
FROM $usable_feed
GROUP BY station_id
