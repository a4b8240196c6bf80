-- T14 bikes on each logged day of the trailing seven days against a target of 25.
SELECT 'daily_output' AS check_name, 'production' AS level, CAST(NULL AS VARCHAR) AS entity_id, task_date AS period_start,
       CAST(count(DISTINCT CASE WHEN task_id = 'T14' THEN bike_unit_id END) AS DOUBLE) AS value, CAST(25 AS DOUBLE) AS threshold,
       count(DISTINCT CASE WHEN task_id = 'T14' THEN bike_unit_id END) < 25 AS breached
FROM task_log WHERE task_date >= DATE '2023-12-25' AND task_date < DATE '2024-01-01'
GROUP BY task_date
