-- Distinct employee rows with their department name and age at 2024-01-01.
SELECT e.employee_id, e.first_name, e.last_name, e.email, e.gender, e.birthday, e.department_id,
       d.description AS dept_name, CAST(2024 - year(e.birthday) AS INTEGER) AS age
FROM (SELECT DISTINCT * FROM employee) e LEFT JOIN department d ON e.department_id = d.dept_id
