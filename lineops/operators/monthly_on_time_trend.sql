-- Exact on-time percent per month, the previous calendar month's value and the change.
WITH m AS (
  SELECT CAST(date_trunc('month', task_date) AS DATE) AS month,
         (20000 * count(*) FILTER (WHERE actual_end_time <= scheduled_end_time) + count(*)) // (2 * count(*)) AS hund
  FROM task_log GROUP BY 1
)
SELECT a.month, a.hund / 100.0 AS on_time_pct, b.hund / 100.0 AS prev_pct, (a.hund - b.hund) / 100.0 AS change
FROM m a LEFT JOIN m b ON b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
