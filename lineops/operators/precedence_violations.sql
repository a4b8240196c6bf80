-- Tasks begun before a direct prerequisite of the same bike was finished, or without a record of it.
WITH edges AS (
  SELECT DISTINCT task_id, unnest(regexp_extract_all(split_part(precedence, '(', 1), '\bT[0-9]+\b')) AS prerequisite_id
  FROM task_type
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY bike_unit_id, task_id ORDER BY actual_end_time DESC NULLS LAST, employee_id DESC,
                               scheduled_end_time DESC, start_time DESC, task_date DESC) AS r
  FROM task_log
), done AS (
  SELECT bike_unit_id, task_id, task_date + to_seconds(start_time) AS begun,
         task_date + to_seconds(actual_end_time + CASE WHEN actual_end_time < start_time - 43200 THEN 86400 ELSE 0 END) AS ended
  FROM ranked WHERE r = 1
)
SELECT t.bike_unit_id, t.task_id, e.prerequisite_id,
       CASE WHEN p.task_id IS NULL THEN 'missing' WHEN p.ended IS NULL THEN 'open' ELSE 'early' END AS violation,
       date_diff('second', t.begun, p.ended) AS early_sec
FROM done t JOIN edges e USING (task_id)
LEFT JOIN done p ON p.bike_unit_id = t.bike_unit_id AND p.task_id = e.prerequisite_id
WHERE e.prerequisite_id <> t.task_id AND e.prerequisite_id IN (SELECT task_id FROM task_type)
  AND (p.task_id IS NULL OR p.ended IS NULL OR t.begun < p.ended)
