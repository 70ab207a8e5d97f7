-- Next active flag of every module and task after module deletions.
WITH ids AS (SELECT DISTINCT target_id AS id FROM change_requests
             WHERE action = 'delete_module' AND target_id IS NOT NULL)
SELECT 'modules' AS table_name, m.id,
       CASE WHEN m.id IN (SELECT id FROM ids) THEN false ELSE m.active END AS active
FROM modules m
UNION ALL
SELECT 'tasks', t.id,
       CASE WHEN t.module_id IN (SELECT id FROM ids) THEN false ELSE t.active END
FROM tasks t
