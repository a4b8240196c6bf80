-- Bikes on the line in every clock hour, at most at one moment, and on average.
WITH repaired AS (
WITH spelled AS (
  SELECT *, (SELECT coalesce(min(task_id) FILTER (t.task_id = l.task_id), min(task_id)) FROM task_type t
             WHERE lower(replace(t.task_id, ' ', '')) = lower(replace(l.task_id, ' ', ''))) AS task
  FROM task_log l
), dated AS (
  SELECT bike_unit_id, task AS task_id, employee_id, task_date + to_seconds(start_time) AS started_at,
         task_date + to_seconds(scheduled_end_time + CASE WHEN scheduled_end_time < start_time - 43200 THEN 86400 ELSE 0 END) AS due_at,
         task_date + to_seconds(actual_end_time + CASE WHEN actual_end_time < start_time - 43200 THEN 86400 ELSE 0 END) AS ended_at
  FROM spelled
), fit AS (
  SELECT *, row_number() OVER (PARTITION BY bike_unit_id, task_id
                               ORDER BY ended_at DESC NULLS LAST, employee_id DESC, due_at DESC, started_at DESC) AS r
  FROM dated WHERE task_id IS NOT NULL AND due_at >= started_at AND (ended_at IS NULL OR ended_at >= started_at)
)
SELECT bike_unit_id, task_id, employee_id, started_at, due_at, ended_at FROM fit WHERE r = 1
), stays AS (
  SELECT bike_unit_id, epoch(min(started_at))::BIGINT AS t0, epoch(max(coalesce(ended_at, started_at)))::BIGINT AS t1
  FROM repaired GROUP BY 1 HAVING t1 > t0
), cut AS (
  SELECT h, greatest(t0, h * 3600) AS a, least(t1, h * 3600 + 3600) AS b
  FROM (SELECT *, unnest(range(t0 // 3600, (t1 - 1) // 3600 + 1)) AS h FROM stays)
), marks AS (
  SELECT DISTINCT h, a AS t FROM cut
), present AS (
  SELECT m.h, m.t, count(*) AS n FROM marks m JOIN cut c ON c.h = m.h AND c.a <= m.t AND m.t < c.b GROUP BY 1, 2
)
SELECT make_timestamp(h * 3600000000) AS hour_start, count(*) AS bikes,
       (SELECT max(n) FROM present p WHERE p.h = cut.h) AS peak, sum(b - a) / 3600.0 AS avg_bikes
FROM cut GROUP BY h
