-- On-time, late and open counts and the exact on-time percent per known task, plus an overall row.
WITH rows AS (SELECT l.*, t.description AS task_name FROM task_log l JOIN task_type t ON l.task_id = t.task_id),
per AS (
  SELECT task_id, any_value(task_name) AS task_name, count(*) AS row_count,
         count(*) FILTER (WHERE actual_end_time <= scheduled_end_time) AS on_time,
         count(*) FILTER (WHERE actual_end_time > scheduled_end_time) AS late,
         count(*) FILTER (WHERE actual_end_time IS NULL) AS open_rows
  FROM rows GROUP BY task_id
  UNION ALL
  SELECT NULL, NULL, count(*), count(*) FILTER (WHERE actual_end_time <= scheduled_end_time),
         count(*) FILTER (WHERE actual_end_time > scheduled_end_time), count(*) FILTER (WHERE actual_end_time IS NULL)
  FROM rows HAVING count(*) > 0
)
SELECT task_id, task_name, row_count, on_time, late, open_rows,
       ((20000 * on_time + row_count) // (2 * row_count)) / 100.0 AS on_time_pct
FROM per
