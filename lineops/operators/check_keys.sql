-- Primary and unique key values held by two or more rows.
SELECT 'department' AS table_name, 'dept_id' AS key_name, dept_id AS key_value,
       count(*) AS row_count, count(DISTINCT department) AS distinct_rows
FROM department WHERE dept_id IS NOT NULL GROUP BY dept_id HAVING count(*) > 1
UNION ALL
SELECT 'employee', 'employee_id', employee_id, count(*), count(DISTINCT employee)
FROM employee WHERE employee_id IS NOT NULL GROUP BY employee_id HAVING count(*) > 1
UNION ALL
SELECT 'employee', 'email', email, count(*), count(DISTINCT employee)
FROM employee WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL
SELECT 'task_type', 'task_id', task_id, count(*), count(DISTINCT task_type)
FROM task_type WHERE task_id IS NOT NULL GROUP BY task_id HAVING count(*) > 1
UNION ALL
SELECT 'task_log', 'bike_unit_id,task_id', bike_unit_id || '|' || task_id, count(*), count(DISTINCT task_log)
FROM task_log WHERE bike_unit_id IS NOT NULL AND task_id IS NOT NULL
GROUP BY bike_unit_id, task_id HAVING count(*) > 1
