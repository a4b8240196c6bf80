-- Prerequisite edges: task IDs named before the first '(' of the precedence text.
SELECT DISTINCT task_id, unnest(regexp_extract_all(split_part(precedence, '(', 1), '\bT[0-9]+\b')) AS prerequisite_id
FROM task_type WHERE precedence IS NOT NULL
