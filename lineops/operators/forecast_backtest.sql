-- Stored runs scored against the series later logged: matched points, MAE, bias and coverage.
WITH pairs AS (SELECT DISTINCT employee_id, department_id AS dept_id FROM employee WHERE department_id IN (SELECT dept_id FROM department)),
actual AS (
  SELECT 'bike_output' AS forecast_name, '' AS series_key, task_date AS ds, CAST(count(DISTINCT bike_unit_id) AS DOUBLE) AS y
  FROM task_log WHERE task_id = 'T14' GROUP BY task_date
  UNION ALL
  SELECT 'on_time_rate', '', ds, ((20000 * "on" + n) // (2 * n)) / 100.0
  FROM (SELECT CAST(date_trunc('week', task_date) AS DATE) AS ds,
               count(*) FILTER (WHERE actual_end_time <= scheduled_end_time) AS "on", count(*) AS n
        FROM task_log GROUP BY 1)
  UNION ALL
  SELECT 'task_duration', series_id, ds, CASE WHEN c > 0 THEN sign(s) * ((200 * abs(s) + 60 * c) // (120 * c)) / 100.0 END
  FROM (SELECT task_date AS ds, task_id AS series_id, CAST(sum(actual_end_time - start_time) AS BIGINT) AS s,
               count(actual_end_time) AS c FROM task_log GROUP BY 1, 2)
  UNION ALL
  SELECT 'dept_throughput', p.dept_id, l.task_date, CAST(count(*) AS DOUBLE)
  FROM task_log l JOIN pairs p ON l.employee_id = p.employee_id GROUP BY 2, 3
),
stored AS (
  SELECT DISTINCT run_timestamp, forecast_name, series_id, ts, forecast, lower_bound, upper_bound,
         CASE WHEN forecast_name IN ('bike_output', 'on_time_rate') THEN '' ELSE series_id END AS series_key
  FROM forecast_run
)
SELECT s.run_timestamp, s.forecast_name, s.series_id, count(*) AS points,
       avg(abs(s.forecast - a.y)) AS mae, avg(s.forecast - a.y) AS bias,
       avg(CASE WHEN s.lower_bound <= a.y AND a.y <= s.upper_bound THEN 1.0 ELSE 0.0 END) AS coverage
FROM stored s JOIN actual a ON s.forecast_name = a.forecast_name AND s.series_key = a.series_key AND s.ts = a.ds
WHERE a.y IS NOT NULL
GROUP BY 1, 2, 3
