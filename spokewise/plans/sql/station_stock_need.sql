WITH rentals AS $current_rentals, events AS (
    SELECT start_station_id AS station_id, epoch_us(start_date) AS moment, -1 AS change FROM rentals
    UNION ALL
    SELECT end_station_id, epoch_us(end_date), 1 FROM rentals
), balances AS (
    SELECT *, make_timestamp(moment)::DATE AS stock_day,
           sum(change) OVER (PARTITION BY station_id, stock_day ORDER BY moment) AS balance
    FROM events
    WHERE station_id IS NOT NULL AND moment IS NOT NULL
)
SELECT station_id, stock_day, greatest(-min(balance), 0)::BIGINT AS bikes_needed,
       greatest(max(balance), 0)::BIGINT AS docks_needed, sum(change)::BIGINT AS net_change
FROM balances
GROUP BY ALL
