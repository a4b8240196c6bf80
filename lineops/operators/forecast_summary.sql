-- Per series of the newest runs: points, total, means, least-squares slope per day and trend.
WITH latest AS (
  SELECT DISTINCT r.run_timestamp, r.forecast_name, r.series_id, r.ts, r.forecast, r.lower_bound, r.upper_bound
  FROM forecast_run r
  JOIN (SELECT forecast_name, max(run_timestamp) AS run_timestamp FROM forecast_run GROUP BY 1) m
    ON r.forecast_name = m.forecast_name AND r.run_timestamp = m.run_timestamp
),
a AS (
  SELECT forecast_name, series_id, count(*) AS points, sum(forecast) AS total, avg(forecast) AS mean_forecast,
         avg(lower_bound) AS mean_lower, avg(upper_bound) AS mean_upper,
         CASE WHEN count(*) > 1 THEN regr_slope(forecast, CAST(ts - DATE '2000-01-03' AS DOUBLE)) END AS slope,
         CAST(max(ts) - min(ts) AS INTEGER) AS span_days
  FROM latest GROUP BY 1, 2
)
SELECT *, CASE WHEN points = 1 OR abs(coalesce(slope, 0) * span_days) <= 0.01 * abs(mean_forecast) THEN 'flat'
               WHEN slope > 0 THEN 'upward' WHEN slope < 0 THEN 'downward' ELSE 'flat' END AS trend
FROM a
