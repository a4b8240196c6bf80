-- Distinct rows of the newest run of each forecast.
SELECT DISTINCT r.run_timestamp, r.forecast_name, r.series_id, r.ts, r.forecast, r.lower_bound, r.upper_bound
FROM forecast_run r
JOIN (SELECT forecast_name, max(run_timestamp) AS run_timestamp FROM forecast_run GROUP BY 1) m
  ON r.forecast_name = m.forecast_name AND r.run_timestamp = m.run_timestamp
