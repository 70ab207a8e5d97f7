-- Task rows inserted, updated or deleted between the cut-over table and the soft-deleted table.
WITH b AS (
  SELECT * FROM tasks WHERE entered_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
), a AS (
  SELECT t.id, t.module_id, t.type_id, t.start_date, t.end_date,
         CASE WHEN t.id IN (SELECT target_id FROM change_requests
                            WHERE action = 'delete_task' AND target_id IS NOT NULL)
              THEN false ELSE t.active END AS active,
         t.entered_at
  FROM tasks t
), j AS (
  SELECT coalesce(a.id, b.id) AS id,
         CASE WHEN b.id IS NULL THEN NULL ELSE struct_pack(module_id := b.module_id, type_id := b.type_id,
              start_date := b.start_date, end_date := b.end_date, active := b.active,
              entered_at := b.entered_at) END AS before,
         CASE WHEN a.id IS NULL THEN NULL ELSE struct_pack(module_id := a.module_id, type_id := a.type_id,
              start_date := a.start_date, end_date := a.end_date, active := a.active,
              entered_at := a.entered_at) END AS after
  FROM b FULL OUTER JOIN a ON a.id = b.id
)
SELECT id,
       CASE WHEN before IS NULL THEN 'insert' WHEN after IS NULL THEN 'delete' ELSE 'update' END AS change,
       before, after
FROM j
WHERE before IS NULL OR after IS NULL OR before IS DISTINCT FROM after
