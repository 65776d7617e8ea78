WITH tracks AS (
    SELECT DISTINCT ON (trip_id) trip_id,
           [fix FOR fix IN track IF abs(fix.latitude) <= 90 AND isfinite(fix.longitude)] AS fixes
    FROM gps_trips
), legs AS (
    SELECT trip_id, false AS is_straight, unnest(fixes[1:-2]) AS a, unnest(fixes[2:]) AS b
    FROM tracks
    WHERE len(fixes) >= 2
    UNION ALL
    SELECT trip_id, true, fixes[1], fixes[-1] FROM tracks WHERE len(fixes) >= 2
), lines AS (
    SELECT trip_id, is_straight, a.latitude AS start_latitude, a.longitude AS start_longitude,
           b.latitude AS end_latitude, b.longitude AS end_longitude
    FROM legs
)
SELECT trip_id, count(*)::INTEGER AS fix_count,
       sum(distance_km) FILTER (NOT is_straight) AS track_km,
       sum(distance_km) FILTER (is_straight) AS straight_km,
       CASE WHEN straight_km >= 0.001 THEN track_km / straight_km END AS detour_ratio
FROM $measured_lines
GROUP BY trip_id
