-- All named metrics and the on-time percent by month, department and known task; exact 2-decimal rounding.
WITH pairs AS (SELECT DISTINCT employee_id, department_id AS dept_id FROM employee WHERE department_id IN (SELECT dept_id FROM department)),
r AS (
  SELECT CAST(date_trunc('month', l.task_date) AS DATE) AS month, p.dept_id, l.task_id, l.bike_unit_id,
         l.start_time, l.actual_end_time,
         l.actual_end_time <= l.scheduled_end_time AS on_t,
         l.actual_end_time > l.scheduled_end_time AS late_t,
         CAST(floor(l.actual_end_time / 60) - floor(l.scheduled_end_time / 60) AS BIGINT) AS var,
         CAST(floor(l.actual_end_time / 60) - floor(l.start_time / 60) AS BIGINT) AS dur
  FROM task_log l JOIN pairs p ON l.employee_id = p.employee_id
  WHERE l.task_id IN (SELECT task_id FROM task_type)
),
g AS (
  SELECT month, dept_id, task_id, count(*) AS row_count,
         CAST(sum(CASE WHEN late_t THEN var END) AS BIGINT) AS late_sum, count(CASE WHEN late_t THEN var END) AS late_n,
         CAST(sum(dur) AS BIGINT) AS dur_sum, count(dur) AS dur_n,
         CAST(floor(max(actual_end_time) / 60) - floor(min(start_time) / 60) AS INTEGER) AS bike_cycle_time,
         count(DISTINCT bike_unit_id) AS distinct_bikes,
         CAST(max(var) AS INTEGER) AS max_over_run,
         count(*) FILTER (WHERE on_t) AS "on",
         stddev_samp(dur) AS sd
  FROM r GROUP BY 1, 2, 3
)
SELECT month, dept_id, task_id, row_count,
       CASE WHEN late_n > 0 THEN sign(late_sum) * ((200 * abs(late_sum) + late_n) // (2 * late_n)) / 100.0 END AS avg_delay_late_only,
       CASE WHEN dur_n > 0 THEN sign(dur_sum) * ((200 * abs(dur_sum) + dur_n) // (2 * dur_n)) / 100.0 END AS avg_duration,
       bike_cycle_time, distinct_bikes, max_over_run,
       CASE WHEN "on" > 0 THEN ((200 * "on" + row_count) // (2 * row_count)) / 100.0 END AS on_time_rate,
       round(sd, 2) AS duration_stdev,
       ((20000 * "on" + row_count) // (2 * row_count)) / 100.0 AS on_time_pct
FROM g
