-- Task scorecard for named periods relative to 2024-01-01.
WITH p(period, s, e) AS (
  SELECT 'last_7_days', DATE '2023-12-25', DATE '2024-01-01'
  UNION ALL SELECT 'last_week', DATE '2023-12-25', DATE '2024-01-01'
  UNION ALL SELECT 'last_month', DATE '2023-12-01', DATE '2024-01-01'
  UNION ALL SELECT 'ytd', DATE '2024-01-01', DATE '2024-01-01'
  UNION ALL SELECT 'prior_business_day', d, CAST(d + 1 AS DATE)
    FROM (SELECT max(task_date) AS d FROM task_log WHERE task_date < DATE '2024-01-01') WHERE d IS NOT NULL
)
SELECT p.period, p.s AS period_start, l.task_id, count(*) AS row_count,
       count(*) FILTER (WHERE l.actual_end_time > l.scheduled_end_time) AS late,
       ((20000 * count(*) FILTER (WHERE l.actual_end_time <= l.scheduled_end_time) + count(*)) // (2 * count(*))) / 100.0 AS on_time_pct,
       avg(floor(l.actual_end_time / 60) - floor(l.start_time / 60)) AS avg_duration_min
FROM task_log l JOIN p ON l.task_date >= p.s AND l.task_date < p.e
WHERE l.task_id IN (SELECT task_id FROM task_type)
GROUP BY 1, 2, 3
