-- The three known tasks with the highest and the three with the lowest unrounded on-time rate.
WITH t AS (SELECT task_id, count(*) AS n, count(*) FILTER (WHERE actual_end_time <= scheduled_end_time) AS "on"
           FROM task_log WHERE task_id IN (SELECT task_id FROM task_type) GROUP BY task_id),
r AS (SELECT *, row_number() OVER (ORDER BY 100.0 * "on" / n DESC, task_id) AS best,
                row_number() OVER (ORDER BY 100.0 * "on" / n ASC, task_id) AS worst FROM t)
SELECT 'best' AS side, CAST(best AS INTEGER) AS rank, task_id, ((20000 * "on" + n) // (2 * n)) / 100.0 AS on_time_pct FROM r WHERE best <= 3
UNION ALL
SELECT 'worst', CAST(worst AS INTEGER), task_id, ((20000 * "on" + n) // (2 * n)) / 100.0 FROM r WHERE worst <= 3
