-- Mean duration in minutes (seconds / 60) of finished rows against the task's baseline minutes.
SELECT b.task_id, a.avg_min, b.baseline_min,
       CASE WHEN b.baseline_min <> 0 THEN a.avg_min / b.baseline_min END AS ratio
FROM (SELECT task_id, avg((actual_end_time - start_time) / 60.0) AS avg_min
      FROM task_log WHERE actual_end_time IS NOT NULL GROUP BY task_id) a
JOIN task_baseline b ON a.task_id = b.task_id
