-- Per collaborator: kind label, collaborations reaching an existing project, distinct projects.
WITH mp AS (
  SELECT m.id AS module_id, p.id AS project_id
  FROM modules m JOIN projects p ON lower(rtrim(m.project_id)) = lower(rtrim(p.id))
), reached AS (
  SELECT c.collaborator_id, c.task_id, t.module_id
  FROM collaborations c JOIN tasks t ON c.task_id = t.id
  WHERE t.module_id IN (SELECT module_id FROM mp)
), cc AS (
  SELECT collaborator_id, count(*) AS n FROM reached GROUP BY collaborator_id
), pc AS (
  SELECT r.collaborator_id, count(DISTINCT mp.project_id) AS n
  FROM reached r JOIN mp ON r.module_id = mp.module_id
  GROUP BY r.collaborator_id
)
SELECT co.id AS collaborator_id, co.first_name, co.last_name,
       CASE WHEN upper(rtrim(co.kind)) = 'I' THEN 'Interno' ELSE 'Externo' END AS kind_label,
       CAST(coalesce(cc.n, 0) AS BIGINT) AS collaboration_count,
       CAST(coalesce(pc.n, 0) AS BIGINT) AS project_count
FROM collaborators co
LEFT JOIN cc ON cc.collaborator_id = co.id
LEFT JOIN pc ON pc.collaborator_id = co.id
