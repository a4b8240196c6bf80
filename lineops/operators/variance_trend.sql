-- Mean schedule variance in minutes of finished rows per month and department of the employee.
WITH pairs AS (SELECT DISTINCT employee_id, department_id AS dept_id FROM employee WHERE department_id IN (SELECT dept_id FROM department))
SELECT CAST(date_trunc('month', l.task_date) AS DATE) AS month, p.dept_id, count(*) AS finished,
       avg(floor(l.actual_end_time / 60) - floor(l.scheduled_end_time / 60)) AS avg_variance_min
FROM task_log l JOIN pairs p ON l.employee_id = p.employee_id
WHERE l.actual_end_time IS NOT NULL
GROUP BY 1, 2
