-- The five alert checks in one table with their tier: CRITICAL when the relative gap past the
-- threshold is at least 0.15, WARNING when above -0.02, else HEALTHY.
WITH pairs AS (SELECT DISTINCT employee_id, department_id AS dept_id FROM employee WHERE department_id IN (SELECT dept_id FROM department)),
checks AS (
SELECT 'task_on_time' AS check_name, 'task' AS level, task_id AS entity_id, DATE '2023-12-25' AS period_start,
       100.0 * count(*) FILTER (WHERE actual_end_time <= scheduled_end_time) / count(*) AS value,
       CAST(90 AS DOUBLE) AS threshold,
       100.0 * count(*) FILTER (WHERE actual_end_time <= scheduled_end_time) / count(*) < 90.0 AS breached
FROM task_log
WHERE task_date >= DATE '2023-12-25' AND task_date < DATE '2024-01-01' AND task_id IN (SELECT task_id FROM task_type)
GROUP BY task_id
UNION ALL
SELECT * FROM (WITH a AS (
  SELECT task_id, avg((actual_end_time - start_time) / 60.0) AS avg_min
  FROM task_log
  WHERE task_date >= DATE '2023-12-25' AND task_date < DATE '2024-01-01' AND actual_end_time IS NOT NULL
  GROUP BY task_id
)
SELECT 'task_duration' AS check_name, 'task' AS level, a.task_id AS entity_id, DATE '2023-12-25' AS period_start,
       a.avg_min / nullif(b.baseline_min, 0) AS value, CAST(1.2 AS DOUBLE) AS threshold, a.avg_min / nullif(b.baseline_min, 0) > 1.2 AS breached
FROM a JOIN task_baseline b ON a.task_id = b.task_id
)
UNION ALL
SELECT * FROM (WITH d AS (SELECT max(task_date) AS d FROM task_log WHERE task_date < DATE '2024-01-01'),
u AS (
  SELECT employee_id, task_date,
         coalesce(sum(CASE WHEN actual_end_time >= start_time THEN actual_end_time - start_time END), 0) / 60.0 / 540.0 AS value
  FROM task_log WHERE task_date = (SELECT d FROM d) GROUP BY 1, 2
)
SELECT 'utilization' AS check_name, 'employee' AS level, employee_id AS entity_id, task_date AS period_start,
       value, CAST(0.6 AS DOUBLE) AS threshold, value < 0.6 AS breached
FROM u
)
UNION ALL
SELECT * FROM (WITH c AS (
  SELECT p.dept_id,
         count(*) FILTER (WHERE l.task_date >= DATE '2023-12-25') AS last,
         count(*) FILTER (WHERE l.task_date < DATE '2023-12-25') AS prior
  FROM task_log l JOIN pairs p ON l.employee_id = p.employee_id
  WHERE l.task_date >= DATE '2023-12-18' AND l.task_date < DATE '2024-01-01'
  GROUP BY p.dept_id
)
SELECT 'department_drop' AS check_name, 'department' AS level, dept_id AS entity_id, DATE '2023-12-25' AS period_start,
       last / prior AS value, CAST(0.85 AS DOUBLE) AS threshold, last / prior < 0.85 AS breached
FROM c WHERE prior > 0
)
UNION ALL
SELECT 'daily_output' AS check_name, 'production' AS level, CAST(NULL AS VARCHAR) AS entity_id, task_date AS period_start,
       CAST(count(DISTINCT CASE WHEN task_id = 'T14' THEN bike_unit_id END) AS DOUBLE) AS value, CAST(25 AS DOUBLE) AS threshold,
       count(DISTINCT CASE WHEN task_id = 'T14' THEN bike_unit_id END) < 25 AS breached
FROM task_log WHERE task_date >= DATE '2023-12-25' AND task_date < DATE '2024-01-01'
GROUP BY task_date
),
tiered AS (
  SELECT *, CASE WHEN check_name = 'task_duration' THEN (value - threshold) / threshold
                 ELSE (threshold - value) / threshold END AS gap
  FROM checks WHERE value IS NOT NULL
)
SELECT check_name, level, entity_id, period_start, value, threshold, breached,
       CASE WHEN gap >= 0.15 THEN 'CRITICAL' WHEN gap > -0.02 THEN 'WARNING' ELSE 'HEALTHY' END AS tier
FROM tiered
