-- One trusted row per bike and task, with mistyped task IDs corrected and times over midnight on the next day.
WITH spelled AS (
  SELECT *, (SELECT coalesce(min(task_id) FILTER (t.task_id = l.task_id), min(task_id)) FROM task_type t
             WHERE lower(replace(t.task_id, ' ', '')) = lower(replace(l.task_id, ' ', ''))) AS task
  FROM task_log l
), dated AS (
  SELECT bike_unit_id, task AS task_id, employee_id, task_date + to_seconds(start_time) AS started_at,
         task_date + to_seconds(scheduled_end_time + CASE WHEN scheduled_end_time < start_time - 43200 THEN 86400 ELSE 0 END) AS due_at,
         task_date + to_seconds(actual_end_time + CASE WHEN actual_end_time < start_time - 43200 THEN 86400 ELSE 0 END) AS ended_at
  FROM spelled
), fit AS (
  SELECT *, row_number() OVER (PARTITION BY bike_unit_id, task_id
                               ORDER BY ended_at DESC NULLS LAST, employee_id DESC, due_at DESC, started_at DESC) AS r
  FROM dated WHERE task_id IS NOT NULL AND due_at >= started_at AND (ended_at IS NULL OR ended_at >= started_at)
)
SELECT bike_unit_id, task_id, employee_id, started_at, due_at, ended_at FROM fit WHERE r = 1
