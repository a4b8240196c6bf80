-- Rows and distinct employees per department of the employee and task ID as stored.
WITH pairs AS (SELECT DISTINCT employee_id, department_id AS dept_id FROM employee WHERE department_id IN (SELECT dept_id FROM department))
SELECT p.dept_id, l.task_id, count(*) AS tasks, count(DISTINCT l.employee_id) AS employees
FROM task_log l JOIN pairs p ON l.employee_id = p.employee_id
GROUP BY 1, 2
