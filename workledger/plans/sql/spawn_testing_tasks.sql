-- Integration and unit testing tasks spawned for each new programming task.
WITH p AS (
  SELECT t.* FROM tasks t JOIN task_types tt ON t.type_id = tt.id
  WHERE t.entered_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
    AND lower(tt.name) LIKE '%programación%'
), ti AS (
  SELECT id, base_rate FROM task_types WHERE lower(rtrim(name)) = 'testing de integración'
  ORDER BY id LIMIT 1
), tu AS (
  SELECT id, base_rate FROM task_types WHERE lower(rtrim(name)) = 'testing unitario'
  ORDER BY id LIMIT 1
), r AS (
  SELECT p.*, row_number() OVER (ORDER BY p.id) - 1 AS rk, (SELECT max(id) FROM tasks) AS top
  FROM p WHERE EXISTS (SELECT 1 FROM ti) AND EXISTS (SELECT 1 FROM tu)
)
SELECT top + 2 * rk + 1 AS id, r.id AS parent_id, module_id, (SELECT id FROM ti) AS type_id,
       CAST(NULL AS DATE) AS start_date, CAST(NULL AS DATE) AS end_date, true AS active, entered_at,
       4 AS estimated_hours, CAST((SELECT base_rate FROM ti) * 4 AS DECIMAL(19, 4)) AS estimated_cost
FROM r
UNION ALL
SELECT top + 2 * rk + 2, r.id, module_id, (SELECT id FROM tu), NULL, NULL, true, entered_at,
       4, CAST((SELECT base_rate FROM tu) * 4 AS DECIMAL(19, 4))
FROM r
