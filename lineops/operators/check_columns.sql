-- Violations of the declared column rules: not null, maximum length, end before start.
WITH rules(table_name, column_name, rule, max_len, violations, table_rows) AS (
  SELECT 'department', 'dept_id', 'not_null', NULL, count(*) FILTER (WHERE dept_id IS NULL), count(*) FROM department
  UNION ALL SELECT 'department', 'description', 'not_null', NULL, count(*) FILTER (WHERE description IS NULL), count(*) FROM department
  UNION ALL SELECT 'department', 'dept_id', 'max_length', 10, count(*) FILTER (WHERE length(dept_id) > 10), count(*) FROM department
  UNION ALL SELECT 'department', 'description', 'max_length', 100, count(*) FILTER (WHERE length(description) > 100), count(*) FROM department
  UNION ALL SELECT 'employee', 'employee_id', 'not_null', NULL, count(*) FILTER (WHERE employee_id IS NULL), count(*) FROM employee
  UNION ALL SELECT 'employee', 'first_name', 'not_null', NULL, count(*) FILTER (WHERE first_name IS NULL), count(*) FROM employee
  UNION ALL SELECT 'employee', 'last_name', 'not_null', NULL, count(*) FILTER (WHERE last_name IS NULL), count(*) FROM employee
  UNION ALL SELECT 'employee', 'email', 'not_null', NULL, count(*) FILTER (WHERE email IS NULL), count(*) FROM employee
  UNION ALL SELECT 'employee', 'employee_id', 'max_length', 20, count(*) FILTER (WHERE length(employee_id) > 20), count(*) FROM employee
  UNION ALL SELECT 'employee', 'first_name', 'max_length', 50, count(*) FILTER (WHERE length(first_name) > 50), count(*) FROM employee
  UNION ALL SELECT 'employee', 'last_name', 'max_length', 50, count(*) FILTER (WHERE length(last_name) > 50), count(*) FROM employee
  UNION ALL SELECT 'employee', 'email', 'max_length', 100, count(*) FILTER (WHERE length(email) > 100), count(*) FROM employee
  UNION ALL SELECT 'employee', 'gender', 'max_length', 10, count(*) FILTER (WHERE length(gender) > 10), count(*) FROM employee
  UNION ALL SELECT 'employee', 'department_id', 'max_length', 10, count(*) FILTER (WHERE length(department_id) > 10), count(*) FROM employee
  UNION ALL SELECT 'task_type', 'task_id', 'not_null', NULL, count(*) FILTER (WHERE task_id IS NULL), count(*) FROM task_type
  UNION ALL SELECT 'task_type', 'description', 'not_null', NULL, count(*) FILTER (WHERE description IS NULL), count(*) FROM task_type
  UNION ALL SELECT 'task_type', 'task_id', 'max_length', 10, count(*) FILTER (WHERE length(task_id) > 10), count(*) FROM task_type
  UNION ALL SELECT 'task_type', 'description', 'max_length', 500, count(*) FILTER (WHERE length(description) > 500), count(*) FROM task_type
  UNION ALL SELECT 'task_type', 'precedence', 'max_length', 500, count(*) FILTER (WHERE length(precedence) > 500), count(*) FROM task_type
  UNION ALL SELECT 'task_log', 'task_date', 'not_null', NULL, count(*) FILTER (WHERE task_date IS NULL), count(*) FROM task_log
  UNION ALL SELECT 'task_log', 'start_time', 'not_null', NULL, count(*) FILTER (WHERE start_time IS NULL), count(*) FROM task_log
  UNION ALL SELECT 'task_log', 'scheduled_end_time', 'not_null', NULL, count(*) FILTER (WHERE scheduled_end_time IS NULL), count(*) FROM task_log
  UNION ALL SELECT 'task_log', 'task_id', 'not_null', NULL, count(*) FILTER (WHERE task_id IS NULL), count(*) FROM task_log
  UNION ALL SELECT 'task_log', 'employee_id', 'not_null', NULL, count(*) FILTER (WHERE employee_id IS NULL), count(*) FROM task_log
  UNION ALL SELECT 'task_log', 'bike_unit_id', 'not_null', NULL, count(*) FILTER (WHERE bike_unit_id IS NULL), count(*) FROM task_log
  UNION ALL SELECT 'task_log', 'task_id', 'max_length', 10, count(*) FILTER (WHERE length(task_id) > 10), count(*) FROM task_log
  UNION ALL SELECT 'task_log', 'employee_id', 'max_length', 20, count(*) FILTER (WHERE length(employee_id) > 20), count(*) FROM task_log
  UNION ALL SELECT 'task_log', 'bike_unit_id', 'max_length', 20, count(*) FILTER (WHERE length(bike_unit_id) > 20), count(*) FROM task_log
  UNION ALL SELECT 'task_log', 'actual_end_time', 'end_before_start', NULL,
                   count(*) FILTER (WHERE actual_end_time IS NOT NULL AND actual_end_time < start_time), count(*) FROM task_log
)
SELECT table_name, column_name, rule, CAST(max_len AS INTEGER) AS max_len,
       CAST(violations AS BIGINT) AS violations, CAST(table_rows AS BIGINT) AS table_rows
FROM rules
