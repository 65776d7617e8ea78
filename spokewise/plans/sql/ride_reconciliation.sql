WITH outcomes AS (
    SELECT coalesce(strftime(make_timestamp(epoch_us(start_date)), '%Y-%m'), 'unknown')
               AS ride_month,
           outcome, count(*) AS ride_count
    FROM $ride_outcomes
    GROUP BY ALL
)
SELECT *, ride_count / sum(ride_count) OVER (PARTITION BY ride_month) AS share FROM outcomes
