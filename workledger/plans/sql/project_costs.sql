-- Booked hours and cost per project (hours x rate of its collaborations) with its estimate.
WITH mp AS (
  SELECT m.id AS module_id, p.id AS project_id
  FROM modules m JOIN projects p ON lower(rtrim(m.project_id)) = lower(rtrim(p.id))
), b AS (
  SELECT mp.project_id, sum(c.hours * c.hourly_rate) AS cost, sum(c.hours) AS hours, count(*) AS n
  FROM collaborations c JOIN tasks t ON c.task_id = t.id JOIN mp ON mp.module_id = t.module_id
  GROUP BY mp.project_id
)
SELECT p.id AS project_id, p.name, p.estimated_cost,
       CAST(coalesce(b.hours, 0) AS BIGINT) AS booked_hours,
       CAST(coalesce(b.cost, 0) AS DECIMAL(38, 4)) AS booked_cost,
       CAST(coalesce(b.n, 0) AS BIGINT) AS collaboration_count
FROM projects p LEFT JOIN b ON b.project_id = p.id
