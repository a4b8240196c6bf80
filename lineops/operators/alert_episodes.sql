-- Runs of dates on which a task's trailing on-time rate is under 90% or its mean duration above 120% of the baseline.
WITH dates AS (
  SELECT unnest(generate_series(min(task_date) + INTERVAL 1 DAY, max(task_date) + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS as_of FROM task_log
), daily AS (
  SELECT task_id, task_date, count(*) AS n, count(*) FILTER (actual_end_time <= scheduled_end_time) AS hit,
         sum(actual_end_time - start_time) AS sec, count(actual_end_time) AS ended
  FROM task_log GROUP BY 1, 2
), windows AS (
  SELECT as_of, task_id, 100.0 * sum(hit) / sum(n) AS pct, sum(sec) / 60.0 / nullif(sum(ended), 0) AS minutes
  FROM dates JOIN daily ON task_date < as_of AND task_date >= as_of - 7 GROUP BY 1, 2
), breached AS (
  SELECT 'task_on_time' AS check_name, task_id, as_of, pct AS value FROM windows
  WHERE task_id IN (SELECT task_id FROM task_type) AND pct < 90
  UNION ALL
  SELECT 'task_duration', task_id, as_of, minutes / baseline_min FROM windows JOIN task_baseline USING (task_id)
  WHERE minutes / baseline_min > 1.2
), runs AS (
  SELECT *, as_of - CAST(row_number() OVER (PARTITION BY check_name, task_id ORDER BY as_of) AS INTEGER) AS run FROM breached
)
SELECT check_name, task_id, min(as_of) AS first_as_of, max(as_of) AS last_as_of, CAST(count(*) AS INTEGER) AS days,
       CASE check_name WHEN 'task_on_time' THEN min(value) ELSE max(value) END AS worst_value,
       max(as_of) = (SELECT max(as_of) FROM dates) AS ongoing
FROM runs GROUP BY check_name, task_id, run
