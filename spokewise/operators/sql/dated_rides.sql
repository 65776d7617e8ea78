-- Ride rows with both station ids, and their times on the UTC clock.
SELECT *,
       make_timestamp(epoch_us(start_date)) AS started,
       make_timestamp(epoch_us(end_date)) AS ended,
       started::DATE AS ride_day,
       coalesce(strftime(started, '%Y-%m'), 'unknown') AS ride_month
FROM rides
WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
