-- New collaborations priced from the task type's base rate (x1.2 for external collaborators).
SELECT c.task_id, c.collaborator_id, c.entered_at,
       CAST(CASE WHEN coalesce(upper(co.kind) LIKE '%E%', false)
                 THEN round(tt.base_rate * CAST(1.2 AS DECIMAL(2, 1)), 4)
                 ELSE tt.base_rate END AS DECIMAL(19, 4)) AS hourly_rate,
       tt.base_rate IS NOT NULL AS accepted,
       CASE WHEN tt.base_rate IS NULL THEN 'no base rate' END AS reason
FROM collaborations c
LEFT JOIN tasks t ON c.task_id = t.id
LEFT JOIN task_types tt ON t.type_id = tt.id
LEFT JOIN collaborators co ON c.collaborator_id = co.id
WHERE c.entered_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
