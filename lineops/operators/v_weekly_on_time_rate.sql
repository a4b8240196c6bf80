-- Percent of rows finished on or before their scheduled end, per Monday-based week,
-- rounded half away from zero to 2 decimals with integer arithmetic.
SELECT ds, ((20000 * "on" + n) // (2 * n)) / 100.0 AS y
FROM (
  SELECT CAST(date_trunc('week', task_date) AS DATE) AS ds,
         count(*) FILTER (WHERE actual_end_time <= scheduled_end_time) AS "on",
         count(*) AS n
  FROM task_log
  GROUP BY 1
)
