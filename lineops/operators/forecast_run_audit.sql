-- Every (run, forecast name) pair: rows, distinct rows, repeats, series, date span and completeness.
WITH runs AS (SELECT DISTINCT run_timestamp FROM forecast_run),
names AS (SELECT DISTINCT forecast_name FROM forecast_run),
per AS (
  SELECT run_timestamp, forecast_name, count(*) AS row_count, count(DISTINCT forecast_run) AS distinct_rows,
         count(DISTINCT coalesce(series_id, chr(0))) AS series, min(ts) AS min_ts, max(ts) AS max_ts
  FROM forecast_run GROUP BY 1, 2
),
p AS (
  SELECT r.run_timestamp, n.forecast_name, coalesce(per.row_count, 0) AS row_count,
         coalesce(per.distinct_rows, 0) AS distinct_rows, coalesce(per.series, 0) AS series, per.min_ts, per.max_ts
  FROM runs r CROSS JOIN names n
  LEFT JOIN per ON per.run_timestamp = r.run_timestamp AND per.forecast_name = n.forecast_name
)
SELECT run_timestamp, forecast_name, row_count, distinct_rows, row_count > distinct_rows AS duplicated,
       series, min_ts, max_ts,
       row_count = 0 OR series < max(series) OVER (PARTITION BY forecast_name) AS partial
FROM p
