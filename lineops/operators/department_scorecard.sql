-- Per department of the employee: rows, active days, rows per day, mean duration, exact on-time percent.
WITH pairs AS (SELECT DISTINCT employee_id, department_id AS dept_id FROM employee WHERE department_id IN (SELECT dept_id FROM department))
SELECT p.dept_id, count(*) AS tasks, count(DISTINCT l.task_date) AS active_days,
       count(*) / count(DISTINCT l.task_date) AS tasks_per_day,
       avg(floor(l.actual_end_time / 60) - floor(l.start_time / 60)) AS avg_duration_min,
       ((20000 * count(*) FILTER (WHERE l.actual_end_time <= l.scheduled_end_time) + count(*)) // (2 * count(*))) / 100.0 AS on_time_pct
FROM task_log l JOIN pairs p ON l.employee_id = p.employee_id
GROUP BY p.dept_id
