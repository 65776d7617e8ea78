WITH kept AS (
    SELECT start_date, end_date FROM $current_rentals WHERE end_date > start_date
), events AS (
    SELECT start_date AS moment, 1 AS change FROM kept UNION ALL SELECT end_date, -1 FROM kept
), levels AS (
    SELECT *, sum(change) OVER (ORDER BY moment) AS under_way FROM events
)
SELECT make_timestamp(epoch_us(moment))::DATE AS ride_day, count(*) AS rentals_started,
       max(under_way)::BIGINT AS peak_rentals,
       first(moment ORDER BY under_way DESC, moment) AS peak_at
FROM levels
WHERE change = 1
GROUP BY ALL
