-- Mean cycle time and schedule variance per day, week, month and quarter, with periods ranked by cycle time.
WITH grains AS (SELECT unnest(['day', 'week', 'month', 'quarter']) AS grain), spans AS (
  SELECT min(task_date + to_seconds(start_time)) FILTER (task_id = 'T1') AS t0,
         max(task_date + to_seconds(actual_end_time)) FILTER (task_id = 'T14') AS t1
  FROM task_log GROUP BY bike_unit_id
), bikes AS (
  SELECT grain, CAST(date_trunc(grain, t1) AS DATE) AS period_start, count(*) AS bikes, avg(date_diff('minute', t0, t1)) AS avg_cycle_min
  FROM spans, grains WHERE t0 IS NOT NULL AND t1 IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY grain ORDER BY avg_cycle_min, period_start) AS cycle_rank FROM bikes
), ends AS (
  SELECT grain, CAST(date_trunc(grain, task_date) AS DATE) AS period_start, count(*) AS finished,
         avg(actual_end_time // 60 - scheduled_end_time // 60) AS avg_variance_min
  FROM task_log, grains WHERE actual_end_time IS NOT NULL GROUP BY 1, 2
)
SELECT grain, period_start, coalesce(bikes, 0) AS bikes, avg_cycle_min, CAST(cycle_rank AS INTEGER) AS cycle_rank,
       coalesce(finished, 0) AS finished, avg_variance_min
FROM ranked FULL JOIN ends USING (grain, period_start)
