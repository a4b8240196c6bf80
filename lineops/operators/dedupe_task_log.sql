-- One row per exact (bike_unit_id, task_id): greatest actual end (NULL lowest), then employee,
-- scheduled end, start and date.
SELECT task_date, start_time, scheduled_end_time, actual_end_time, task_id, employee_id, bike_unit_id
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY bike_unit_id, task_id
    ORDER BY actual_end_time DESC NULLS LAST, employee_id DESC, scheduled_end_time DESC, start_time DESC, task_date DESC
  ) AS rn
  FROM task_log
)
WHERE rn = 1
