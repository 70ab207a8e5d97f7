-- Runs of days between the busy days of each collaborator, from the busy days themselves.
WITH d AS (
  SELECT DISTINCT c.collaborator_id, CAST(unnest(range(t.start_date, t.end_date + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day
  FROM collaborations c JOIN tasks t ON c.task_id = t.id WHERE t.start_date <= t.end_date
), n AS (
  SELECT *, lead(day) OVER (PARTITION BY collaborator_id ORDER BY day) AS following FROM d
), f AS (
  SELECT collaborator_id, NULL AS free_from, min(day) - 1 AS free_to FROM d GROUP BY ALL
  UNION ALL SELECT collaborator_id, max(day) + 1, NULL FROM d GROUP BY ALL
  UNION ALL SELECT collaborator_id, day + 1, following - 1 FROM n WHERE following > day + 1
)
SELECT c.id AS collaborator_id, free_from, free_to, CAST(free_to - free_from + 1 AS INT) AS days
FROM collaborators c LEFT JOIN f ON c.id = f.collaborator_id
