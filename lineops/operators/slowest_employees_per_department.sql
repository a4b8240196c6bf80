-- Per department, the five employees with the longest mean whole-minute duration; ties by ID.
WITH pairs AS (SELECT DISTINCT employee_id, department_id AS dept_id FROM employee WHERE department_id IN (SELECT dept_id FROM department)),
e AS (
  SELECT p.dept_id, l.employee_id, count(*) AS finished,
         avg(floor(l.actual_end_time / 60) - floor(l.start_time / 60)) AS avg_duration_min
  FROM task_log l JOIN pairs p ON l.employee_id = p.employee_id
  WHERE l.actual_end_time IS NOT NULL GROUP BY 1, 2
),
r AS (SELECT *, row_number() OVER (PARTITION BY dept_id ORDER BY avg_duration_min DESC, employee_id) AS rank FROM e)
SELECT dept_id, CAST(rank AS INTEGER) AS rank, employee_id, finished, avg_duration_min FROM r WHERE rank <= 5
