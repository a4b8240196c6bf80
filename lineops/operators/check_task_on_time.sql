-- Task on-time percent over [2024-01-01 - 7 days, 2024-01-01) against 90.
SELECT 'task_on_time' AS check_name, 'task' AS level, task_id AS entity_id, DATE '2023-12-25' AS period_start,
       100.0 * count(*) FILTER (WHERE actual_end_time <= scheduled_end_time) / count(*) AS value,
       CAST(90 AS DOUBLE) AS threshold,
       100.0 * count(*) FILTER (WHERE actual_end_time <= scheduled_end_time) / count(*) < 90.0 AS breached
FROM task_log
WHERE task_date >= DATE '2023-12-25' AND task_date < DATE '2024-01-01' AND task_id IN (SELECT task_id FROM task_type)
GROUP BY task_id
