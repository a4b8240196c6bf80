-- Per employee: rows, distinct bikes, mean whole-minute duration and exact on-time percent.
SELECT employee_id, count(*) AS tasks, count(DISTINCT bike_unit_id) AS bikes,
       avg(floor(actual_end_time / 60) - floor(start_time / 60)) AS avg_duration_min,
       ((20000 * count(*) FILTER (WHERE actual_end_time <= scheduled_end_time) + count(*)) // (2 * count(*))) / 100.0 AS on_time_pct
FROM task_log GROUP BY employee_id
