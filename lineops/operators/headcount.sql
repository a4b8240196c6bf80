-- Distinct employees per department row (zero included), from the roster.
SELECT d.dept_id, d.description AS dept_name,
       (SELECT count(DISTINCT e.employee_id) FROM employee e WHERE e.department_id = d.dept_id) AS employees
FROM department d
