-- The rows of the enclosing statement's table "lines", each with the geodesic distance_km between
-- its start and end point, or null unless both are usable. The heading is found by bisection, and
-- the integrals come from the series in Karney, "Algorithms for geodesics" (2013), equations 15-25.
WITH RECURSIVE problems AS (
    SELECT DISTINCT
           [start_latitude, start_longitude, end_latitude, end_longitude] AS points,
           1 / 298.257223563::DOUBLE AS f,
           atan((1 - f) * tan(radians(greatest(abs(start_latitude), abs(end_latitude))))) AS beta1,
           atan((1 - f) * tan(radians(least(abs(start_latitude), abs(end_latitude)))))
               * sign(start_latitude) * sign(end_latitude) AS beta2,
           abs(end_longitude % 360 - start_longitude % 360) % 360 AS apart
    FROM lines
    WHERE abs(start_latitude) <= 90 AND isfinite(start_latitude + start_longitude)
      AND abs(end_latitude) <= 90 AND isfinite(end_latitude + end_longitude)
), search AS (
    SELECT points, f, beta1, beta2, apart, 0 AS step, pi() / 2 AS heading, 0::DOUBLE AS km
    FROM problems
    UNION ALL
    SELECT points, f, beta1, beta2, apart, step + 1,
           heading + if(missed > 0, 1, -1) * pi() / 2 ** (step + 2),
           6378.137::DOUBLE * ((1 - f) * i1 + clairaut * missed)
    FROM (
        SELECT *,
               (1 + e ** 2 / 4 + e ** 4 / 64) / (1 - e) * (
                   s1 - s2 - (e / 2 - 3 * e ** 3 / 16 + e ** 5 / 32) * wave2
                   - (e ** 2 / 16 - e ** 4 / 32) * wave4 - e ** 3 / 48 * wave6
                   - 5 * e ** 4 / 512 * wave8
               ) AS i1,
               radians(least(apart, 360 - apart)) - omega + f * clairaut * (
                   1 - (1 - n) / 2 * e - (2 + n - 3 * n * n) / 8 * e ** 2
                   - (1 + 3 * n) / 16 * e ** 3 - 3 * e ** 4 / 64
               ) * (
                   s1 - s2 + ((1 - n) / 4 * e + e ** 2 / 8 + 3 * e ** 3 / 64) * wave2
                   + ((2 - 3 * n) / 32 * e ** 2 + 3 * e ** 3 / 64) * wave4
                   + 5 * e ** 3 / 192 * wave6
               ) AS missed
        FROM (
            SELECT *, f / (2 - f) AS n, k2 / (1 + sqrt(1 + k2)) ** 2 AS e,
                   sin(2 * s1) - sin(2 * s2) AS wave2, sin(4 * s1) - sin(4 * s2) AS wave4,
                   sin(6 * s1) - sin(6 * s2) AS wave6, sin(8 * s1) - sin(8 * s2) AS wave8
            FROM (
                SELECT *, cos(beta1) * sin(heading) AS clairaut, cos(beta1) * cos(heading) AS x1,
                       sqrt(x1 * x1 + sin(beta1 - beta2) * sin(beta1 + beta2)) AS x2,
                       atan2(sin(beta1), x1) AS s1, atan2(sin(beta2), x2) AS s2,
                       atan2(clairaut * sin(beta1), x1) - atan2(clairaut * sin(beta2), x2) AS omega,
                       f * (2 - f) / (1 - f) ** 2 * (1 - clairaut ** 2) AS k2
                FROM search
                WHERE step < 40
            )
        )
    )
)
SELECT lines.*, if(km < 1e-11, 0, km) AS distance_km
FROM lines
LEFT JOIN (SELECT points, km FROM search WHERE step = 40)
       ON points = [start_latitude, start_longitude, end_latitude, end_longitude]
