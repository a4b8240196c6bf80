-- Who did the tasks that were late in the last week of 2023, and which departments were short on days of low output.
WITH past AS (SELECT * FROM task_log WHERE task_date < DATE '2024-01-01'),
recent AS (SELECT * FROM past WHERE task_date >= DATE '2023-12-25'),
late AS (
  SELECT task_id, 100.0 * count(*) FILTER (actual_end_time <= scheduled_end_time) / count(*) AS pct
  FROM recent WHERE task_id IN (SELECT task_id FROM task_type) GROUP BY 1 HAVING pct < 90
), low AS (
  SELECT task_date, CAST(count(DISTINCT bike_unit_id) FILTER (task_id = 'T14') AS DOUBLE) AS bikes FROM recent GROUP BY 1 HAVING bikes < 25
), staff AS (
  SELECT DISTINCT employee_id, department_id AS dept_id FROM employee WHERE department_id IN (SELECT dept_id FROM department)
), active AS (
  SELECT dept_id, task_date, count(DISTINCT employee_id) AS n FROM past JOIN staff USING (employee_id) GROUP BY 1, 2
), week AS (
  SELECT dept_id, CAST(date_trunc('week', task_date) AS DATE) AS monday, avg(n) AS mean FROM active GROUP BY 1, 2
)
SELECT 'task_on_time' AS check_name, task_id AS entity_id, DATE '2023-12-25' AS period_start, pct AS alert_value, 90.0::DOUBLE AS threshold,
       'employee' AS evidence_kind, employee_id AS evidence_id,
       100.0 * count(*) FILTER (actual_end_time <= scheduled_end_time) / count(*) AS value, pct AS expected
FROM recent JOIN late USING (task_id) GROUP BY task_id, employee_id, pct
UNION ALL
SELECT 'daily_output', NULL, low.task_date, bikes, 25.0, 'department', week.dept_id, coalesce(n, 0), mean
FROM low JOIN week ON monday = CAST(date_trunc('week', low.task_date) AS DATE)
LEFT JOIN active ON active.dept_id = week.dept_id AND active.task_date = low.task_date
WHERE coalesce(n, 0) < mean
