-- Completed bikes, rows and unrounded on-time percent in Q1 against Q3 2023.
WITH q AS (
  SELECT CASE WHEN task_date >= DATE '2023-01-01' AND task_date < DATE '2023-04-01' THEN 'a'
              WHEN task_date >= DATE '2023-07-01' AND task_date < DATE '2023-10-01' THEN 'b' END AS side, *
  FROM task_log
),
s AS (
  SELECT count(DISTINCT CASE WHEN side = 'a' AND task_id = 'T14' THEN bike_unit_id END) AS bikes_a,
         count(DISTINCT CASE WHEN side = 'b' AND task_id = 'T14' THEN bike_unit_id END) AS bikes_b,
         count(*) FILTER (WHERE side = 'a') AS tasks_a, count(*) FILTER (WHERE side = 'b') AS tasks_b,
         count(*) FILTER (WHERE side = 'a' AND actual_end_time <= scheduled_end_time) AS on_a,
         count(*) FILTER (WHERE side = 'b' AND actual_end_time <= scheduled_end_time) AS on_b
  FROM q
),
v AS (
  SELECT 'completed_bikes' AS metric, CAST(bikes_a AS DOUBLE) AS value_a, CAST(bikes_b AS DOUBLE) AS value_b FROM s
  UNION ALL SELECT 'tasks', tasks_a, tasks_b FROM s
  UNION ALL SELECT 'on_time_pct', 100.0 * on_a / nullif(tasks_a, 0), 100.0 * on_b / nullif(tasks_b, 0) FROM s
)
SELECT metric, value_a, value_b, value_b - value_a AS difference,
       CASE WHEN value_a <> 0 THEN 100.0 * (value_b - value_a) / value_a END AS pct_change
FROM v
