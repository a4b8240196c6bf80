-- Every task ranked by mean whole-minute duration, longest first, NULLs sharing the last rank.
WITH a AS (SELECT task_id, avg(floor(actual_end_time / 60) - floor(start_time / 60)) AS avg_duration_min
           FROM task_log WHERE actual_end_time IS NOT NULL GROUP BY task_id)
SELECT t.task_id, t.description AS task_name, a.avg_duration_min,
       CAST(rank() OVER (ORDER BY a.avg_duration_min DESC NULLS LAST) AS INTEGER) AS rank
FROM task_type t LEFT JOIN a ON t.task_id = a.task_id
