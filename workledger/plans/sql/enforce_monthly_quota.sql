-- New collaborations beyond 15 per collaborator and month of task start are rejected.
WITH n AS (
  SELECT c.task_id, c.collaborator_id, c.entered_at, date_trunc('month', t.start_date) AS m
  FROM collaborations c LEFT JOIN tasks t ON c.task_id = t.id
  WHERE c.entered_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
), e AS (
  SELECT c.collaborator_id, date_trunc('month', t.start_date) AS m, count(*) AS cnt
  FROM collaborations c JOIN tasks t ON c.task_id = t.id
  WHERE c.entered_at < TIMESTAMPTZ '2026-01-01 00:00:00+00' AND t.start_date IS NOT NULL
  GROUP BY 1, 2
), r AS (
  SELECT n.*, coalesce(e.cnt, 0) AS existing,
         row_number() OVER (PARTITION BY n.collaborator_id, n.m
                            ORDER BY n.entered_at, n.task_id, n.collaborator_id) - 1 AS k
  FROM n LEFT JOIN e ON e.collaborator_id = n.collaborator_id AND e.m = n.m
)
SELECT task_id, collaborator_id, entered_at,
       m IS NULL OR existing + k < 15 AS accepted,
       CASE WHEN m IS NOT NULL AND existing + k >= 15 THEN 'monthly quota' END AS reason
FROM r
