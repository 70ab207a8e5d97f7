-- People at work on each project, counted day by day.
WITH matched AS (
  SELECT m.id AS module_id, min(p.id) AS project_id
  FROM modules m JOIN projects p ON lower(rtrim(p.id)) = lower(rtrim(m.project_id))
  GROUP BY m.id
), spans AS (
  SELECT DISTINCT project_id, collaborator_id, start_date, end_date
  FROM collaborations c JOIN tasks t ON c.task_id = t.id JOIN matched USING (module_id)
  WHERE start_date <= end_date
), days AS (
  SELECT DISTINCT project_id, collaborator_id, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS day FROM spans
), counts AS (
  SELECT project_id, day, count(*) AS people FROM days GROUP BY project_id, day
), peaks AS (
  SELECT project_id, max(people) AS people FROM counts GROUP BY project_id
)
SELECT p.id AS project_id, coalesce(max(k.people), 0) AS peak_people, min(c.day) AS peak_from, count(c.day) AS peak_days
FROM projects p LEFT JOIN peaks k ON k.project_id = p.id LEFT JOIN counts c ON c.project_id = k.project_id AND c.people = k.people
GROUP BY p.id
