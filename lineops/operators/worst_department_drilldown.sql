-- The department with the lowest on-time rate, and its five employees with the lowest rate.
WITH pairs AS (SELECT DISTINCT employee_id, department_id AS dept_id FROM employee WHERE department_id IN (SELECT dept_id FROM department)),
rows AS (SELECT l.*, p.dept_id FROM task_log l JOIN pairs p ON l.employee_id = p.employee_id),
worst AS (
  SELECT dept_id FROM rows GROUP BY dept_id
  ORDER BY 100.0 * count(*) FILTER (WHERE actual_end_time <= scheduled_end_time) / count(*), dept_id LIMIT 1
),
e AS (
  SELECT dept_id, employee_id, count(*) AS tasks,
         count(*) FILTER (WHERE actual_end_time > scheduled_end_time) AS late,
         count(*) FILTER (WHERE actual_end_time <= scheduled_end_time) AS "on"
  FROM rows WHERE dept_id = (SELECT dept_id FROM worst) GROUP BY 1, 2
),
r AS (SELECT *, row_number() OVER (ORDER BY 100.0 * "on" / tasks, tasks DESC, employee_id) AS rank FROM e)
SELECT dept_id, CAST(rank AS INTEGER) AS rank, employee_id, tasks, late,
       ((20000 * "on" + tasks) // (2 * tasks)) / 100.0 AS on_time_pct
FROM r WHERE rank <= 5
