-- Rows in the week of 2023-12-25 over rows in the week before, per department, against 0.85.
WITH pairs AS (SELECT DISTINCT employee_id, department_id AS dept_id FROM employee WHERE department_id IN (SELECT dept_id FROM department)),
c AS (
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
