-- Booked against estimated hours and days late of each module on 2026-01-01.
WITH booked AS (
  SELECT t.module_id, sum(c.hours) AS hours FROM collaborations c JOIN tasks t ON c.task_id = t.id GROUP BY t.module_id
)
SELECT m.id AS module_id, coalesce(b.hours, 0) AS booked_hours, coalesce(b.hours, 0) - m.estimated_hours AS hours_over,
       datediff('day', m.estimated_end_date, coalesce(m.end_date, DATE '2026-01-01')) AS days_late
FROM modules m LEFT JOIN booked b ON b.module_id = m.id
