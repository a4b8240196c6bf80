-- Active employees per department and day against the department's mean over the same week.
WITH pairs AS (SELECT DISTINCT employee_id, department_id AS dept_id FROM employee WHERE department_id IN (SELECT dept_id FROM department)),
d AS (
  SELECT p.dept_id, l.task_date, CAST(date_trunc('week', l.task_date) AS DATE) AS week_start,
         count(DISTINCT l.employee_id) AS active_employees
  FROM task_log l JOIN pairs p ON l.employee_id = p.employee_id GROUP BY 1, 2, 3
)
SELECT dept_id, task_date, week_start, active_employees,
       avg(active_employees) OVER (PARTITION BY dept_id, week_start) AS week_mean,
       active_employees / avg(active_employees) OVER (PARTITION BY dept_id, week_start) AS ratio
FROM d
