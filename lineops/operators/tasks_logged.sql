-- Log rows per grain and period.
WITH tagged AS (
  SELECT 'day' AS grain, task_date AS period_start FROM task_log
  UNION ALL SELECT 'week', CAST(date_trunc('week', task_date) AS DATE) FROM task_log
  UNION ALL SELECT 'month', CAST(date_trunc('month', task_date) AS DATE) FROM task_log
  UNION ALL SELECT 'quarter', CAST(date_trunc('quarter', task_date) AS DATE) FROM task_log
)
SELECT grain, period_start, count(*) AS task_rows FROM tagged GROUP BY 1, 2
