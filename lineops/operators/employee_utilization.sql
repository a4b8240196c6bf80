-- Active minutes (finished, well-ordered rows) over a 540-minute shift, per employee and day.
SELECT employee_id, task_date,
       coalesce(sum(CASE WHEN actual_end_time >= start_time THEN actual_end_time - start_time END), 0) / 60.0 AS active_min,
       coalesce(sum(CASE WHEN actual_end_time >= start_time THEN actual_end_time - start_time END), 0) / 60.0 / 540.0 AS utilization
FROM task_log GROUP BY 1, 2
