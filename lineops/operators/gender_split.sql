-- Distinct employees and their share per department and gender as stored.
WITH t AS (SELECT DISTINCT employee_id, department_id AS dept_id, gender FROM employee
           WHERE department_id IN (SELECT dept_id FROM department)),
tot AS (SELECT dept_id, count(DISTINCT employee_id) AS total FROM t GROUP BY dept_id)
SELECT t.dept_id, t.gender, count(DISTINCT t.employee_id) AS employees,
       count(DISTINCT t.employee_id) / any_value(tot.total) AS share
FROM t JOIN tot ON t.dept_id = tot.dept_id
GROUP BY t.dept_id, t.gender
