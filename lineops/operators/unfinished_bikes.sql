-- Bikes with a T1 row and no T14 row.
SELECT bike_unit_id, min(task_date) AS first_date, max(task_date) AS last_date, count(*) AS tasks,
       count(DISTINCT task_id) AS distinct_tasks, count(*) FILTER (WHERE actual_end_time IS NULL) AS open_rows
FROM task_log GROUP BY bike_unit_id
HAVING bool_or(task_id = 'T1') AND NOT bool_or(task_id = 'T14')
