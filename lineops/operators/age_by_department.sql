-- Mean, least and greatest age in calendar years at 2024-01-01 per department.
WITH p AS (SELECT DISTINCT employee_id, department_id AS dept_id, birthday FROM employee
           WHERE birthday IS NOT NULL AND department_id IN (SELECT dept_id FROM department))
SELECT dept_id, count(*) AS employees, avg(2024 - year(birthday)) AS avg_age,
       CAST(min(2024 - year(birthday)) AS INTEGER) AS min_age, CAST(max(2024 - year(birthday)) AS INTEGER) AS max_age
FROM p GROUP BY dept_id
