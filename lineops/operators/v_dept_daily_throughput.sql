-- Log rows per date and department; a row counts once per known department of its employee.
WITH pairs AS (
  SELECT DISTINCT e.employee_id, e.department_id AS dept_id
  FROM employee e
  WHERE e.department_id IN (SELECT dept_id FROM department)
)
SELECT l.task_date AS ds, p.dept_id AS series_id, count(*) AS y
FROM task_log l JOIN pairs p ON l.employee_id = p.employee_id
GROUP BY 1, 2
