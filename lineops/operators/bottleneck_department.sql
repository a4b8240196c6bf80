-- Departments ranked by utilization (desc), then unrounded on-time rate (asc), then ID.
WITH pairs AS (SELECT DISTINCT employee_id, department_id AS dept_id FROM employee WHERE department_id IN (SELECT dept_id FROM department)),
agg AS (
  SELECT p.dept_id,
         coalesce(sum(CASE WHEN l.actual_end_time >= l.start_time THEN l.actual_end_time - l.start_time END), 0) / 60.0
           / (540.0 * count(DISTINCT (l.employee_id, l.task_date))) AS utilization,
         count(*) FILTER (WHERE l.actual_end_time <= l.scheduled_end_time) AS "on", count(*) AS n
  FROM task_log l JOIN pairs p ON l.employee_id = p.employee_id
  GROUP BY p.dept_id
)
SELECT dept_id, utilization, ((20000 * "on" + n) // (2 * n)) / 100.0 AS on_time_pct,
       CAST(row_number() OVER (ORDER BY utilization DESC, 100.0 * "on" / n ASC, dept_id) AS INTEGER) AS rank
FROM agg
