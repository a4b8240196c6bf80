-- Active minutes on the latest logged day before 2024-01-01 over a 540-minute shift, against 0.6.
WITH d AS (SELECT max(task_date) AS d FROM task_log WHERE task_date < DATE '2024-01-01'),
u AS (
  SELECT employee_id, task_date,
         coalesce(sum(CASE WHEN actual_end_time >= start_time THEN actual_end_time - start_time END), 0) / 60.0 / 540.0 AS value
  FROM task_log WHERE task_date = (SELECT d FROM d) GROUP BY 1, 2
)
SELECT 'utilization' AS check_name, 'employee' AS level, employee_id AS entity_id, task_date AS period_start,
       value, CAST(0.6 AS DOUBLE) AS threshold, value < 0.6 AS breached
FROM u
