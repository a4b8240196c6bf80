-- Per bike: rows, first and last date, and minutes from the earliest start to the latest end by time of day.
SELECT bike_unit_id, count(*) AS tasks, min(task_date) AS first_date, max(task_date) AS last_date,
       CAST(floor(max(actual_end_time) / 60) - floor(min(start_time) / 60) AS INTEGER) AS cycle_min
FROM task_log GROUP BY bike_unit_id
