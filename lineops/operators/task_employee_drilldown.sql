-- T8 rows of the trailing week per employee, with the employee's known departments.
WITH pairs AS (SELECT DISTINCT employee_id, department_id AS dept_id FROM employee WHERE department_id IN (SELECT dept_id FROM department)),
d AS (SELECT employee_id, list_sort(list(DISTINCT dept_id)) AS dept_ids FROM pairs GROUP BY employee_id),
e AS (
  SELECT employee_id, count(*) AS tasks,
         count(*) FILTER (WHERE actual_end_time > scheduled_end_time) AS late,
         count(*) FILTER (WHERE actual_end_time IS NULL) AS open_rows,
         count(*) FILTER (WHERE actual_end_time <= scheduled_end_time) AS "on"
  FROM task_log
  WHERE task_id = 'T8' AND task_date >= DATE '2023-12-25' AND task_date < DATE '2024-01-01'
  GROUP BY employee_id
)
SELECT e.employee_id, coalesce(d.dept_ids, CAST([] AS VARCHAR[])) AS dept_ids, e.tasks, e.late, e.open_rows,
       ((20000 * e."on" + e.tasks) // (2 * e.tasks)) / 100.0 AS on_time_pct
FROM e LEFT JOIN d ON e.employee_id = d.employee_id
