-- Bookings, hours and cost per client and month, with the client's running cost.
WITH p AS (
  SELECT lower(rtrim(id)) AS k, client_id FROM projects
  QUALIFY row_number() OVER (PARTITION BY lower(rtrim(id)) ORDER BY id) = 1
), b AS (
  SELECT a.id AS client_id, CAST(date_trunc('month', t.start_date) AS DATE) AS month, count(*) AS bookings,
         CAST(coalesce(sum(c.hours), 0) AS BIGINT) AS hours, coalesce(sum(c.hours * c.hourly_rate), 0) AS cost
  FROM collaborations c
  LEFT JOIN tasks t ON c.task_id = t.id
  LEFT JOIN modules m ON t.module_id = m.id
  LEFT JOIN p ON lower(rtrim(m.project_id)) = p.k
  LEFT JOIN client_accounts a ON p.client_id = a.id
  GROUP BY ALL
)
SELECT *, CASE WHEN month IS NOT NULL THEN (
    SELECT sum(e.cost) FROM b e WHERE e.client_id IS NOT DISTINCT FROM b.client_id AND e.month <= b.month) END AS cost_to_date
FROM b
