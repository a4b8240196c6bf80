-- Distinct bikes with a final-step (T14) row dated in the period, per grain and period.
WITH t14 AS (SELECT task_date, bike_unit_id FROM task_log WHERE task_id = 'T14'),
tagged AS (
  SELECT 'day' AS grain, task_date AS period_start, bike_unit_id FROM t14
  UNION ALL SELECT 'week', CAST(date_trunc('week', task_date) AS DATE), bike_unit_id FROM t14
  UNION ALL SELECT 'month', CAST(date_trunc('month', task_date) AS DATE), bike_unit_id FROM t14
  UNION ALL SELECT 'quarter', CAST(date_trunc('quarter', task_date) AS DATE), bike_unit_id FROM t14
)
SELECT grain, period_start, count(DISTINCT bike_unit_id) AS bikes FROM tagged GROUP BY 1, 2
