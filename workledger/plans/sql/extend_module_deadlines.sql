-- Modules with new tasks: estimated end moved to the latest new end date, never back.
WITH l AS (
  SELECT module_id, max(end_date) AS latest FROM tasks
  WHERE entered_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' GROUP BY module_id
)
SELECT m.id AS module_id, m.estimated_end_date AS old_estimated_end_date,
       CASE WHEN m.estimated_end_date IS NOT NULL AND l.latest > m.estimated_end_date
            THEN l.latest ELSE m.estimated_end_date END AS new_estimated_end_date
FROM modules m JOIN l ON l.module_id = m.id
