-- Stored collaborations with the latest valid correction of hours and of the rate.
WITH v AS (
  SELECT * FROM booking_log
  WHERE action = 'correct' AND (hours IS NULL OR hours BETWEEN 1 AND 32767) AND (hourly_rate IS NULL OR hourly_rate >= 0)
)
SELECT task_id, collaborator_id,
       coalesce((SELECT last(v.hours ORDER BY v.entered_at, v.log_id) FROM v WHERE v.hours IS NOT NULL
                 AND v.task_id = c.task_id AND v.collaborator_id = c.collaborator_id), hours) AS hours,
       coalesce((SELECT last(v.hourly_rate ORDER BY v.entered_at, v.log_id) FROM v WHERE v.hourly_rate IS NOT NULL
                 AND v.task_id = c.task_id AND v.collaborator_id = c.collaborator_id), hourly_rate) AS hourly_rate,
       active, entered_at
FROM collaborations c
