-- Employees of each department by their minutes over what everyone needed for the same tasks in the same month.
WITH repaired AS (
WITH spelled AS (
  SELECT *, (SELECT coalesce(min(task_id) FILTER (t.task_id = l.task_id), min(task_id)) FROM task_type t
             WHERE lower(replace(t.task_id, ' ', '')) = lower(replace(l.task_id, ' ', ''))) AS task
  FROM task_log l
), dated AS (
  SELECT bike_unit_id, task AS task_id, employee_id, task_date + to_seconds(start_time) AS started_at,
         task_date + to_seconds(scheduled_end_time + CASE WHEN scheduled_end_time < start_time - 43200 THEN 86400 ELSE 0 END) AS due_at,
         task_date + to_seconds(actual_end_time + CASE WHEN actual_end_time < start_time - 43200 THEN 86400 ELSE 0 END) AS ended_at
  FROM spelled
), fit AS (
  SELECT *, row_number() OVER (PARTITION BY bike_unit_id, task_id
                               ORDER BY ended_at DESC NULLS LAST, employee_id DESC, due_at DESC, started_at DESC) AS r
  FROM dated WHERE task_id IS NOT NULL AND due_at >= started_at AND (ended_at IS NULL OR ended_at >= started_at)
)
SELECT bike_unit_id, task_id, employee_id, started_at, due_at, ended_at FROM fit WHERE r = 1
), usual AS (
  SELECT *, epoch(ended_at - started_at) / 60.0 AS minutes,
         avg(epoch(ended_at - started_at) / 60.0) OVER (PARTITION BY task_id, date_trunc('month', started_at)) AS expected
  FROM repaired WHERE ended_at IS NOT NULL
), staff AS (
  SELECT DISTINCT employee_id, department_id AS dept_id FROM employee WHERE department_id IN (SELECT dept_id FROM department)
), sums AS (
  SELECT dept_id, employee_id, count(*) AS tasks, sum(minutes) AS actual_min, sum(expected) AS expected_min,
         CASE WHEN sum(expected) <> 0 THEN sum(minutes) / sum(expected) END AS ratio
  FROM usual JOIN staff USING (employee_id) GROUP BY 1, 2
)
SELECT *, CAST(row_number() OVER (PARTITION BY dept_id ORDER BY round(ratio, 9) NULLS LAST, employee_id) AS INTEGER) AS speed_rank FROM sums
