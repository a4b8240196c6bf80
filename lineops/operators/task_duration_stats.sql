-- Mean, sample standard deviation and maximum duration in whole minutes per known task.
SELECT task_id, count(*) AS finished,
       avg(floor(actual_end_time / 60) - floor(start_time / 60)) AS avg_duration_min,
       stddev_samp(floor(actual_end_time / 60) - floor(start_time / 60)) AS stddev_duration_min,
       CAST(max(floor(actual_end_time / 60) - floor(start_time / 60)) AS INTEGER) AS max_duration_min
FROM task_log
WHERE actual_end_time IS NOT NULL AND task_id IN (SELECT task_id FROM task_type)
GROUP BY task_id
