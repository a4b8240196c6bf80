-- Per known task: late rows, mean variance of late rows, largest variance in minutes.
SELECT l.task_id,
       count(*) FILTER (WHERE actual_end_time > scheduled_end_time) AS late_rows,
       avg(CASE WHEN actual_end_time > scheduled_end_time
                THEN floor(actual_end_time / 60) - floor(scheduled_end_time / 60) END) AS avg_delay_min,
       CAST(max(floor(actual_end_time / 60) - floor(scheduled_end_time / 60)) AS INTEGER) AS max_overrun_min
FROM task_log l WHERE l.task_id IN (SELECT task_id FROM task_type)
GROUP BY l.task_id
