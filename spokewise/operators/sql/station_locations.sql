-- The smallest usable location of each listed station. The range test alone would let NaN through,
-- because DuckDB skips it where the file's statistics, which leave NaN out, are within the range.
SELECT id AS station_id, latitude, longitude
FROM stations
WHERE id IS NOT NULL AND abs(latitude) <= 90 AND isfinite(latitude + longitude)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY latitude, longitude) = 1
