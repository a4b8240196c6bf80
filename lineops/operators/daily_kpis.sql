-- Daily summary: rows, completed bikes, exact on-time percent, mean duration, active employees, open rows.
SELECT task_date, count(*) AS task_rows,
       count(DISTINCT CASE WHEN task_id = 'T14' THEN bike_unit_id END) AS bikes_completed,
       ((20000 * count(*) FILTER (WHERE actual_end_time <= scheduled_end_time) + count(*)) // (2 * count(*))) / 100.0 AS on_time_pct,
       avg(floor(actual_end_time / 60) - floor(start_time / 60)) AS avg_duration_min,
       count(DISTINCT employee_id) AS active_employees,
       count(*) FILTER (WHERE actual_end_time IS NULL) AS open_rows
FROM task_log GROUP BY task_date
