-- Mean duration over the trailing seven days divided by the baseline, against 1.2.
WITH a AS (
  SELECT task_id, avg((actual_end_time - start_time) / 60.0) AS avg_min
  FROM task_log
  WHERE task_date >= DATE '2023-12-25' AND task_date < DATE '2024-01-01' AND actual_end_time IS NOT NULL
  GROUP BY task_id
)
SELECT 'task_duration' AS check_name, 'task' AS level, a.task_id AS entity_id, DATE '2023-12-25' AS period_start,
       a.avg_min / nullif(b.baseline_min, 0) AS value, CAST(1.2 AS DOUBLE) AS threshold, a.avg_min / nullif(b.baseline_min, 0) > 1.2 AS breached
FROM a JOIN task_baseline b ON a.task_id = b.task_id
