-- Distinct (task, collaborator) pairs overlapping other tasks of the same collaborator.
WITH i AS (
  SELECT DISTINCT c.task_id, c.collaborator_id, t.start_date AS s, t.end_date AS e
  FROM collaborations c JOIN tasks t ON c.task_id = t.id
  WHERE t.start_date IS NOT NULL AND t.end_date IS NOT NULL
)
SELECT a.task_id, a.collaborator_id, count(DISTINCT b.task_id) AS overlap_count
FROM i a JOIN i b
  ON a.collaborator_id = b.collaborator_id AND a.task_id <> b.task_id
 AND a.s <= b.e AND b.s <= a.e
GROUP BY a.task_id, a.collaborator_id
