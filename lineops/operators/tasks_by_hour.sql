-- Rows, exact on-time percent and mean whole-minute duration per department of the employee and start hour.
WITH pairs AS (SELECT DISTINCT employee_id, department_id AS dept_id FROM employee
               WHERE department_id IN (SELECT dept_id FROM department))
SELECT p.dept_id, CAST(l.start_time // 3600 AS INTEGER) AS hour, count(*) AS task_rows,
       ((20000 * count(*) FILTER (WHERE l.actual_end_time <= l.scheduled_end_time) + count(*)) // (2 * count(*))) / 100.0 AS on_time_pct,
       avg(floor(l.actual_end_time / 60) - floor(l.start_time / 60)) AS avg_duration_min
FROM task_log l JOIN pairs p ON l.employee_id = p.employee_id
GROUP BY 1, 2
