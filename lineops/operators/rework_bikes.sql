-- Bikes whose ID ends with rework suffixes, their extra rows and minutes, and whether the original unit was logged.
WITH rework AS (
  SELECT DISTINCT *, regexp_replace(bike_unit_id, '(-REWORK-[0-9]+)+$', '') AS unit,
         actual_end_time - start_time + CASE WHEN actual_end_time < start_time - 43200 THEN 86400 ELSE 0 END AS sec
  FROM task_log WHERE regexp_matches(bike_unit_id, '.(-REWORK-[0-9]+)+$')
)
SELECT bike_unit_id, unit AS original_unit_id, count(*) AS extra_tasks,
       coalesce(sum(sec) FILTER (sec >= 0), 0) / 60.0 AS added_min,
       unit IN (SELECT bike_unit_id FROM task_log) AS original_logged
FROM rework GROUP BY 1, 2
