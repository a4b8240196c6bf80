-- Per ISO weekday: working days, mean daily T14 bikes, mean daily rows, mean whole-minute duration.
WITH daily AS (
  SELECT task_date, count(*) AS n, count(DISTINCT CASE WHEN task_id = 'T14' THEN bike_unit_id END) AS bikes
  FROM task_log GROUP BY task_date
),
dur AS (
  SELECT isodow(task_date) AS weekday, avg(floor(actual_end_time / 60) - floor(start_time / 60)) AS avg_duration_min
  FROM task_log GROUP BY 1
)
SELECT CAST(isodow(d.task_date) AS INTEGER) AS weekday, count(*) AS days, avg(d.bikes) AS avg_daily_bikes,
       avg(d.n) AS avg_daily_tasks, any_value(dur.avg_duration_min) AS avg_duration_min
FROM daily d JOIN dur ON isodow(d.task_date) = dur.weekday
GROUP BY 1
