-- Employees whose unrounded on-time percent is under 80.
SELECT employee_id, tasks, late, ((20000 * "on" + tasks) // (2 * tasks)) / 100.0 AS on_time_pct
FROM (SELECT employee_id, count(*) AS tasks,
             count(*) FILTER (WHERE actual_end_time > scheduled_end_time) AS late,
             count(*) FILTER (WHERE actual_end_time <= scheduled_end_time) AS "on"
      FROM task_log GROUP BY employee_id)
WHERE 100.0 * "on" < 80.0 * tasks
