-- Mean minutes from the earliest T1 start to the latest finished T14 end per bike, by month of the end.
WITH per_bike AS (
  SELECT bike_unit_id,
         min(CASE WHEN task_id = 'T1' THEN (task_date - DATE '1970-01-01') * 86400 + start_time END) AS t0,
         max(CASE WHEN task_id = 'T14' AND actual_end_time IS NOT NULL
                  THEN (task_date - DATE '1970-01-01') * 86400 + actual_end_time END) AS t1
  FROM task_log GROUP BY bike_unit_id
)
SELECT CAST(date_trunc('month', DATE '1970-01-01' + CAST(t1 // 86400 AS INTEGER)) AS DATE) AS month,
       count(*) AS bikes, avg(t1 // 60 - t0 // 60) AS avg_cycle_min
FROM per_bike WHERE t0 IS NOT NULL AND t1 IS NOT NULL
GROUP BY 1
