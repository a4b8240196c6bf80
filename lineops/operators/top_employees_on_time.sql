-- The five employees with the highest unrounded on-time rate; ties by more rows, then ID.
WITH e AS (SELECT employee_id, count(*) AS tasks, count(*) FILTER (WHERE actual_end_time <= scheduled_end_time) AS "on"
           FROM task_log GROUP BY employee_id),
r AS (SELECT *, row_number() OVER (ORDER BY 100.0 * "on" / tasks DESC, tasks DESC, employee_id) AS rank FROM e)
SELECT CAST(rank AS INTEGER) AS rank, employee_id, tasks, ((20000 * "on" + tasks) // (2 * tasks)) / 100.0 AS on_time_pct
FROM r WHERE rank <= 5
