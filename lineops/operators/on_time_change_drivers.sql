-- How much each task's own rate and the changed mix added to the change of the on-time rate, November to December 2023.
WITH rows AS (
  SELECT task_id, month(task_date) AS m, coalesce(actual_end_time <= scheduled_end_time, false)::INT AS hit
  FROM task_log
  WHERE task_date BETWEEN DATE '2023-11-01' AND DATE '2023-12-31' AND task_id IN (SELECT task_id FROM task_type)
), total AS (
  SELECT count(*) FILTER (m = 11) AS na, count(*) FILTER (m = 12) AS nb, 100 * avg(hit) FILTER (m = 11) AS ta, 100 * avg(hit) FILTER (m = 12) AS tb
  FROM rows
), task AS (
  SELECT task_id, count(*) FILTER (m = 11) AS a, count(*) FILTER (m = 12) AS b,
         100 * avg(hit) FILTER (m = 11) AS pa, 100 * avg(hit) FILTER (m = 12) AS pb
  FROM rows GROUP BY 1
), rated AS (
  SELECT task_id, a / na AS share_a, b / nb AS share_b, coalesce(pa, pb) AS pct_a, coalesce(pb, pa) AS pct_b, ta, tb
  FROM task, total WHERE na > 0 AND nb > 0
)
SELECT task_id, share_a, share_b, pct_a, pct_b, (pct_b - pct_a) * (share_a + share_b) / 2 AS rate_effect,
       (share_b - share_a) * ((pct_a + pct_b) / 2 - (ta + tb) / 2) AS mix_effect
FROM rated
