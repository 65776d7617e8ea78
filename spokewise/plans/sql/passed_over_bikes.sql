WITH rentals AS (
    FROM $current_rentals WHERE bike_id IS NOT NULL AND start_date IS NOT NULL
), waits AS (
    SELECT bike_id, rental_id, end_station_id AS station_id, end_date AS waiting_from,
           lead(start_date) OVER in_order AS waiting_until, start_date
    FROM rentals
    WINDOW in_order AS (PARTITION BY bike_id ORDER BY start_date, rental_id)
    QUALIFY end_station_id IS NOT NULL AND end_date >= start_date
        AND (waiting_until IS NULL OR lead(start_station_id) OVER in_order = end_station_id)
), counted AS (
    SELECT w.*, count(*) AS pass_count
    FROM waits w
    JOIN rentals r ON r.start_station_id = w.station_id AND r.bike_id <> w.bike_id
                  AND r.start_date > waiting_from
                  AND r.start_date < coalesce(waiting_until, 'infinity')
    GROUP BY ALL
)
SELECT * EXCLUDE (start_date)
FROM counted
QUALIFY row_number() OVER (PARTITION BY bike_id ORDER BY pass_count DESC, start_date, rental_id) = 1
