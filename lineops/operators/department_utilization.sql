-- Per department: active minutes over 540 shift minutes per employee-day worked.
WITH pairs AS (SELECT DISTINCT employee_id, department_id AS dept_id FROM employee WHERE department_id IN (SELECT dept_id FROM department))
SELECT p.dept_id, count(DISTINCT (l.employee_id, l.task_date)) AS employee_days,
       coalesce(sum(CASE WHEN l.actual_end_time >= l.start_time THEN l.actual_end_time - l.start_time END), 0) / 60.0 AS active_min,
       coalesce(sum(CASE WHEN l.actual_end_time >= l.start_time THEN l.actual_end_time - l.start_time END), 0) / 60.0
         / (540.0 * count(DISTINCT (l.employee_id, l.task_date))) AS utilization
FROM task_log l JOIN pairs p ON l.employee_id = p.employee_id
GROUP BY p.dept_id
