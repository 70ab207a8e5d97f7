-- Final active flags after streamed module deletions and retirements (each on its request's UTC date).
WITH d AS (
  SELECT DISTINCT target_id AS id FROM change_requests
  WHERE action = 'delete_module' AND target_id IS NOT NULL
), r AS (
  SELECT target_id AS id, CAST(timezone('UTC', requested_at) AS DATE) AS day FROM change_requests
  WHERE action = 'retire_module' AND target_id > 0
)
SELECT 'modules' AS table_name, m.id,
       CASE WHEN m.id IN (SELECT id FROM d) OR m.id IN (SELECT id FROM r) THEN false
            ELSE m.active END AS active
FROM modules m
UNION ALL
SELECT 'tasks', t.id,
       CASE WHEN t.module_id IN (SELECT id FROM d)
              OR EXISTS (SELECT 1 FROM r WHERE r.id = t.module_id
                         AND (t.start_date > r.day OR t.end_date > r.day))
            THEN false ELSE t.active END
FROM tasks t
