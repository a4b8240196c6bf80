-- Every pair joined by a directed path of prerequisite edges, with the fewest edges and a cycle flag.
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
pairs AS (SELECT task_id, prerequisite_id, min(depth) AS depth FROM paths GROUP BY 1, 2)
SELECT p.task_id, p.prerequisite_id, CAST(p.depth AS INTEGER) AS depth,
       EXISTS (SELECT 1 FROM pairs c WHERE c.task_id = p.task_id AND c.prerequisite_id = p.task_id) AS in_cycle
FROM pairs p
