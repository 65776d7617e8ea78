-- Least squares by successive orthogonalisation: each step removes one predictor from the rest.
WITH observations AS (
    SELECT ln(ride_count) AS y,
           ln(sum(ride_count) OVER (PARTITION BY start_station_id)) AS a,
           ln(sum(ride_count) OVER (PARTITION BY end_station_id)) AS b,
           ln(greatest(distance_km, 0.001)) AS c
    FROM $ridden_pairs
    WHERE start_station_id <> end_station_id
    QUALIFY distance_km >= 0.001
), without_a AS (
    SELECT *, if(var_pop(a) OVER () > 1e-15, a, NULL) AS free_a,
           b - free_a * regr_slope(b, a) OVER () AS b1, c - free_a * regr_slope(c, a) OVER () AS c1
    FROM observations
), without_b AS (
    SELECT *, c1 - if(var_pop(b1) OVER () > 1e-15, b1, NULL) * regr_slope(c1, b1) OVER () AS c2
    FROM without_a
), with_c AS (
    SELECT *, if(var_pop(c2) OVER () > 1e-15, regr_slope(y, c2) OVER (), NULL) AS kc FROM without_b
), with_b AS (
    SELECT *, regr_slope(y - kc * c, b1) OVER () AS kb FROM with_c
), with_a AS (
    SELECT *, regr_slope(y - kc * c - kb * b, a) OVER () AS ka FROM with_b
)
SELECT count(*) AS pair_count, avg(y - ka * a - kb * b - kc * c) AS intercept,
       min(ka) AS departure_exponent, min(kb) AS arrival_exponent, min(kc) AS distance_exponent,
       CASE WHEN min(y) < max(y) THEN 1 - var_pop(y - ka * a - kb * b - kc * c) / var_pop(y)
       END AS r_squared
FROM with_a
