-- Non-null foreign key values with no parent row.
SELECT 'employee' AS table_name, 'department_id' AS column_name, department_id AS value, count(*) AS row_count
FROM employee
WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT dept_id FROM department WHERE dept_id IS NOT NULL)
GROUP BY department_id
UNION ALL
SELECT 'task_log', 'task_id', task_id, count(*)
FROM task_log
WHERE task_id IS NOT NULL AND task_id NOT IN (SELECT task_id FROM task_type WHERE task_id IS NOT NULL)
GROUP BY task_id
UNION ALL
SELECT 'task_log', 'employee_id', employee_id, count(*)
FROM task_log
WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employee WHERE employee_id IS NOT NULL)
GROUP BY employee_id
