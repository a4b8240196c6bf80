-- T14 bikes per Monday-based week with the previous week's value, difference and percent change.
WITH w AS (SELECT CAST(date_trunc('week', task_date) AS DATE) AS week_start, count(DISTINCT bike_unit_id) AS bikes
           FROM task_log WHERE task_id = 'T14' GROUP BY 1)
SELECT a.week_start, a.bikes, b.bikes AS prev_bikes, a.bikes - b.bikes AS difference,
       CASE WHEN b.bikes <> 0 THEN 100.0 * (a.bikes - b.bikes) / b.bikes END AS pct_change
FROM w a LEFT JOIN w b ON b.week_start = a.week_start - 7
