-- Projects that ended before 2023 without a later task, with the number of rows below them.
WITH named AS (
  SELECT min(id) AS id, lower(rtrim(id, ' ')) AS name_key FROM projects GROUP BY ALL
), m AS (
  SELECT modules.id, named.id AS project_id FROM modules JOIN named ON lower(rtrim(modules.project_id, ' ')) = name_key
), t AS (
  SELECT tasks.*, m.project_id FROM tasks JOIN m ON module_id = m.id
), c AS (
  SELECT t.project_id FROM collaborations JOIN t ON task_id = t.id
)
SELECT id AS project_id, (SELECT count(*) FROM m WHERE m.project_id = p.id) AS module_count,
       (SELECT count(*) FROM t WHERE t.project_id = p.id) AS task_count,
       (SELECT count(*) FROM c WHERE c.project_id = p.id) AS collaboration_count
FROM projects p
WHERE end_date < DATE '2023-01-01'
  AND id NOT IN (SELECT project_id FROM t WHERE start_date >= DATE '2023-01-01' OR end_date >= DATE '2023-01-01')
