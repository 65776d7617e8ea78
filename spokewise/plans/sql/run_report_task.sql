WITH reports AS (
    SELECT 1 AS run_number, count(*) AS line_count, if(count(*) > 0, 3, 0) AS field_count,
           coalesce(sum(ride_count), 0)::BIGINT AS ride_total
    FROM $pair_counts
    UNION ALL
    SELECT unnest([2, 3]), count(*), if(count(*) > 0, 4, 0), coalesce(sum(ride_count), 0)::BIGINT
    FROM $located_pair_counts
)
SELECT run_number, ['easy', 'hard', 'other'][run_number] AS task, run_number < 3 AS succeeded,
       line_count, field_count, ride_total
FROM reports
