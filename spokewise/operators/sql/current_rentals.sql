-- The latest version of each rental.
SELECT *,
       coalesce(strftime(make_timestamp(epoch_us(start_date)), '%Y-%m'), 'unknown') AS ride_month
FROM rides
QUALIFY row_number() OVER (
    PARTITION BY rental_id
    ORDER BY loaded_at DESC, start_station_id DESC NULLS LAST, end_station_id DESC NULLS LAST,
             start_station_name DESC NULLS LAST, end_station_name DESC NULLS LAST,
             start_date DESC NULLS LAST, end_date DESC NULLS LAST, duration DESC NULLS LAST,
             bike_id DESC NULLS LAST, bike_model DESC NULLS LAST
) = 1
