-- Collaborations whose stored rate differs from the pricing rule.
WITH p AS (
  SELECT c.task_id, c.collaborator_id, c.entered_at, c.hourly_rate,
         CAST(CASE WHEN coalesce(upper(co.kind) LIKE '%E%', false)
                   THEN round(tt.base_rate * CAST(1.2 AS DECIMAL(2, 1)), 4)
                   ELSE tt.base_rate END AS DECIMAL(19, 4)) AS expected_rate
  FROM collaborations c
  LEFT JOIN tasks t ON c.task_id = t.id
  LEFT JOIN task_types tt ON t.type_id = tt.id
  LEFT JOIN collaborators co ON c.collaborator_id = co.id
)
SELECT * FROM p
WHERE hourly_rate IS NULL OR expected_rate IS NULL OR hourly_rate <> expected_rate
