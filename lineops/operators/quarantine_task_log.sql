-- Log rows that break at least one rule, with the sorted codes of the rules they break.
WITH keyed AS (
  SELECT *, count(DISTINCT (task_date, start_time, scheduled_end_time, actual_end_time, task_id, employee_id, bike_unit_id))
              OVER (PARTITION BY bike_unit_id, task_id) AS variants
  FROM task_log
),
flagged AS (
  SELECT task_date, start_time, scheduled_end_time, actual_end_time, task_id, employee_id, bike_unit_id,
         list_filter([
           CASE WHEN variants > 1 THEN 'conflicting_key' END,
           CASE WHEN actual_end_time IS NOT NULL AND actual_end_time < start_time THEN 'end_before_start' END,
           CASE WHEN length(task_id) > 10 OR length(employee_id) > 20 OR length(bike_unit_id) > 20 THEN 'too_long' END,
           CASE WHEN employee_id NOT IN (SELECT employee_id FROM employee WHERE employee_id IS NOT NULL) THEN 'unknown_employee' END,
           CASE WHEN task_id NOT IN (SELECT task_id FROM task_type WHERE task_id IS NOT NULL) THEN 'unknown_task' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM keyed
)
SELECT * FROM flagged WHERE len(reasons) > 0
