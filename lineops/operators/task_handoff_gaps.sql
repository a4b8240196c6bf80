-- Minutes from a task's actual end to the next task's start on the same bike, per task pair,
-- over one row per (bike, task) kept by the de-duplication rule.
WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY bike_unit_id, task_id
      ORDER BY actual_end_time DESC NULLS LAST, employee_id DESC, scheduled_end_time DESC, start_time DESC, task_date DESC
    ) AS rn
    FROM task_log
  ) WHERE rn = 1
),
s AS (
  SELECT task_id,
         lead(task_id) OVER w AS next_task_id,
         CASE WHEN actual_end_time IS NOT NULL THEN (task_date - DATE '1970-01-01') * 86400 + actual_end_time END AS e,
         lead((task_date - DATE '1970-01-01') * 86400 + start_time) OVER w AS ns
  FROM d
  WINDOW w AS (PARTITION BY bike_unit_id ORDER BY task_date, start_time, task_id)
)
SELECT task_id, next_task_id, count(*) AS handoffs, avg((ns - e) / 60.0) AS avg_gap_min,
       max((ns - e) / 60.0) AS max_gap_min, count(*) FILTER (WHERE ns - e < 0) AS overlaps
FROM s WHERE next_task_id IS NOT NULL AND e IS NOT NULL
GROUP BY 1, 2
