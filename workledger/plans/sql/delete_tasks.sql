-- Outcome of each delete_task request applied in order (two-stage delete).
WITH r AS (
  SELECT request_id, target_id AS task_id,
         row_number() OVER (PARTITION BY target_id ORDER BY requested_at, request_id) - 1 AS k
  FROM change_requests WHERE action = 'delete_task'
), s AS (
  SELECT r.*, t.id IS NOT NULL AS found, coalesce(t.active, true) AS initially_active,
         EXISTS (SELECT 1 FROM collaborations c WHERE c.task_id = r.task_id) AS referenced
  FROM r LEFT JOIN tasks t ON t.id = r.task_id
)
SELECT request_id, task_id,
       CASE WHEN task_id IS NULL OR NOT found THEN 'none'
            WHEN initially_active AND k = 0 THEN 'deactivated'
            WHEN referenced THEN 'rejected'
            WHEN k = (CASE WHEN initially_active THEN 1 ELSE 0 END) THEN 'removed'
            ELSE 'none' END AS outcome
FROM s
