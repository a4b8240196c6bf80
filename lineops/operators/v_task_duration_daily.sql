-- Mean task duration in minutes per date and task, 2 decimals half away from zero; NULL if no row ended.
SELECT ds, series_id,
       CASE WHEN c > 0 THEN sign(s) * ((200 * abs(s) + 60 * c) // (120 * c)) / 100.0 END AS y
FROM (
  SELECT task_date AS ds, task_id AS series_id,
         CAST(sum(actual_end_time - start_time) AS BIGINT) AS s,
         count(actual_end_time) AS c
  FROM task_log
  GROUP BY 1, 2
)
