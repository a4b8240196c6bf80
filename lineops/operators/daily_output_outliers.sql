-- Daily T14 bikes against the mean over all dates: percent gap, z-score and extreme flags.
WITH s AS (SELECT task_date AS ds, count(DISTINCT bike_unit_id) AS y FROM task_log WHERE task_id = 'T14' GROUP BY 1),
st AS (SELECT avg(y) AS mean, stddev_samp(y) AS sd, max(y) AS mx, min(y) AS mn FROM s)
SELECT ds, y AS value, mean, 100.0 * (y - mean) / mean AS pct_gap,
       CASE WHEN sd <> 0 THEN (y - mean) / sd END AS z,
       coalesce(abs(CASE WHEN sd <> 0 THEN (y - mean) / sd END) > 3, false) AS is_outlier,
       y = mx AS is_max, y = mn AS is_min
FROM s, st
