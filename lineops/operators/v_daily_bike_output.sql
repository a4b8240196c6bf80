-- Distinct bikes that reached the final step (T14), per date.
SELECT task_date AS ds, count(DISTINCT bike_unit_id) AS y
FROM task_log
WHERE task_id = 'T14'
GROUP BY task_date
