-- Unordered pairs of different tasks where neither is a prerequisite of the other.
WITH RECURSIVE edges AS (
  SELECT DISTINCT task_id, unnest(regexp_extract_all(split_part(precedence, '(', 1), '\bT[0-9]+\b')) AS prerequisite_id
  FROM task_type WHERE precedence IS NOT NULL
),
bound AS (SELECT count(*) AS n FROM (SELECT task_id FROM edges UNION SELECT prerequisite_id FROM edges)),
paths(task_id, prerequisite_id, depth) AS (
  SELECT task_id, prerequisite_id, 1 FROM edges
  UNION
  SELECT p.task_id, e.prerequisite_id, p.depth + 1
  FROM paths p JOIN edges e ON p.prerequisite_id = e.task_id
  WHERE p.depth < (SELECT n FROM bound)
),
closure AS (SELECT DISTINCT task_id, prerequisite_id FROM paths),
ids AS (SELECT DISTINCT task_id FROM task_type WHERE task_id IS NOT NULL)
SELECT a.task_id AS task_a, b.task_id AS task_b
FROM ids a JOIN ids b ON a.task_id < b.task_id
WHERE NOT EXISTS (SELECT 1 FROM closure c WHERE c.task_id = a.task_id AND c.prerequisite_id = b.task_id)
  AND NOT EXISTS (SELECT 1 FROM closure c WHERE c.task_id = b.task_id AND c.prerequisite_id = a.task_id)
