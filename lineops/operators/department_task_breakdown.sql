-- On-time rate of the drivetrain department by task.
WITH staff AS (SELECT DISTINCT employee_id FROM employee WHERE department_id = 'DRIV' AND 'DRIV' IN (SELECT dept_id FROM department))
SELECT task_id, description AS task_name, count(*) AS tasks, count(*) FILTER (actual_end_time > scheduled_end_time) AS late,
       count(*) FILTER (actual_end_time IS NULL) AS open_rows,
       CAST(round(100.0::DECIMAL(18, 6) * count(*) FILTER (actual_end_time <= scheduled_end_time) / count(*), 2) AS DOUBLE) AS on_time_pct,
       avg(actual_end_time // 60 - start_time // 60) AS avg_duration_min
FROM task_log JOIN task_type USING (task_id) WHERE employee_id IN (SELECT employee_id FROM staff)
GROUP BY 1, 2
