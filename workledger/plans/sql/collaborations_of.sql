-- Every collaboration row of collaborator 7, repeats kept.
SELECT task_id, collaborator_id, hours, hourly_rate, active, entered_at
FROM collaborations
WHERE collaborator_id = 7
