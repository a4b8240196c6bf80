-- Rows per employee and day worked.
SELECT employee_id, task_date, count(*) AS tasks FROM task_log GROUP BY 1, 2
