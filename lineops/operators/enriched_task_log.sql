-- Each log row with task name, each known department of its employee, and per-row time facts.
WITH pairs AS (SELECT DISTINCT employee_id, department_id AS dept_id FROM employee WHERE department_id IN (SELECT dept_id FROM department))
SELECT l.task_date, l.start_time, l.scheduled_end_time, l.actual_end_time, l.task_id, l.employee_id, l.bike_unit_id,
       t.description AS task_name, p.dept_id, d.description AS dept_name,
       CAST(floor(l.actual_end_time / 60) - floor(l.start_time / 60) AS INTEGER) AS duration_min,
       l.actual_end_time - l.start_time AS duration_sec,
       CAST(floor(l.actual_end_time / 60) - floor(l.scheduled_end_time / 60) AS INTEGER) AS variance_min,
       CASE WHEN l.actual_end_time IS NULL THEN 'open'
            WHEN l.actual_end_time <= l.scheduled_end_time THEN 'on_time' ELSE 'late' END AS status
FROM task_log l
LEFT JOIN task_type t ON l.task_id = t.task_id
LEFT JOIN pairs p ON l.employee_id = p.employee_id
LEFT JOIN department d ON p.dept_id = d.dept_id
