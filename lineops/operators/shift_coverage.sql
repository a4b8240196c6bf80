-- Planned against worked employees per department and date.
WITH planned AS (
  SELECT employee_id, shift_date AS work_date, max(planned_min) AS planned_min FROM shift_roster WHERE planned_min > 0 GROUP BY 1, 2
), worked AS (
  SELECT DISTINCT employee_id, task_date AS work_date, 1 AS active FROM task_log
), staff AS (
  SELECT DISTINCT employee_id, department_id AS dept_id FROM employee WHERE department_id IN (SELECT dept_id FROM department)
)
SELECT dept_id, work_date, count(planned_min) AS scheduled, count(*) FILTER (planned_min IS NOT NULL AND active = 1) AS worked,
       count(*) FILTER (planned_min IS NOT NULL AND active IS NULL) AS idle, count(*) FILTER (planned_min IS NULL) AS unscheduled,
       CAST(coalesce(sum(planned_min), 0) AS BIGINT) AS planned_min
FROM planned FULL JOIN worked USING (employee_id, work_date) JOIN staff USING (employee_id)
GROUP BY 1, 2
