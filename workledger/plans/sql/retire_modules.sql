-- Modules and their tasks after 2026-01-01 hit by valid retire requests, plus rejected requests.
WITH ids AS (
  SELECT DISTINCT target_id AS id FROM change_requests
  WHERE action = 'retire_module' AND target_id > 0
)
SELECT 'modules' AS table_name, m.id, CAST(NULL AS BIGINT) AS request_id, CAST(NULL AS VARCHAR) AS reason
FROM modules m WHERE m.id IN (SELECT id FROM ids)
UNION ALL
SELECT 'tasks', t.id, NULL, NULL FROM tasks t
WHERE t.module_id IN (SELECT id FROM ids)
  AND (t.start_date > DATE '2026-01-01' OR t.end_date > DATE '2026-01-01')
UNION ALL
SELECT 'rejected', target_id, request_id, 'invalid id' FROM change_requests
WHERE action = 'retire_module' AND (target_id IS NULL OR target_id <= 0)
