-- Minutes from the earliest T1 start to the latest finished T14 end of bikes that end on a later date.
WITH points AS (
  SELECT bike_unit_id, task_id, task_date + to_seconds(start_time) AS begun,
         task_date + to_seconds(actual_end_time + CASE WHEN actual_end_time < start_time - 43200 THEN 86400 ELSE 0 END) AS done
  FROM task_log
), spans AS (
  SELECT bike_unit_id, min(begun) FILTER (task_id = 'T1') AS t0, max(done) FILTER (task_id = 'T14') AS t1
  FROM points GROUP BY 1
)
SELECT bike_unit_id, CAST(t0 AS DATE) AS start_date, CAST(t1 AS DATE) AS end_date, date_diff('minute', t0, t1) AS cycle_min
FROM spans WHERE CAST(t1 AS DATE) > CAST(t0 AS DATE)
