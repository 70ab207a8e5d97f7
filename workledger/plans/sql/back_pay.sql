-- Paid and due amounts per collaborator, at the base rates in force when each row was entered.
WITH r AS (
  SELECT id AS type_id, TIMESTAMPTZ '0001-01-01 00:00:00+00' AS since, base_rate AS rate FROM task_types
  UNION ALL
  (SELECT target_id, requested_at, new_rate FROM change_requests WHERE action = 'set_rate'
   QUALIFY row_number() OVER (PARTITION BY target_id, requested_at ORDER BY request_id DESC) = 1)
), w AS (
  SELECT c.*, t.type_id, coalesce(upper(p.kind) LIKE '%E%', false) AS external
  FROM collaborations c LEFT JOIN tasks t ON c.task_id = t.id LEFT JOIN collaborators p ON c.collaborator_id = p.id
), d AS (
  SELECT w.collaborator_id, w.hours, w.hourly_rate,
         CAST(CASE WHEN external THEN round(rate * CAST(1.2 AS DECIMAL(2, 1)), 4) ELSE rate END AS DECIMAL(19, 4)) AS due_rate
  FROM w ASOF LEFT JOIN r ON w.type_id = r.type_id AND w.entered_at >= r.since
  WHERE w.type_id IS NULL OR w.type_id IN (SELECT id FROM task_types)
  UNION ALL
  SELECT collaborator_id, hours, hourly_rate, NULL FROM w WHERE type_id NOT IN (SELECT id FROM task_types)
), s AS (
  SELECT *, hours IS NOT NULL AND hourly_rate IS NOT NULL AND due_rate IS NOT NULL AS priced FROM d
)
SELECT collaborator_id, count(*) FILTER (priced) AS priced_rows, count(*) FILTER (NOT priced) AS unpriced_rows,
       coalesce(sum(hours * hourly_rate) FILTER (priced), 0) AS paid, coalesce(sum(hours * due_rate) FILTER (priced), 0) AS due,
       coalesce(sum(hours * due_rate) FILTER (priced), 0) - coalesce(sum(hours * hourly_rate) FILTER (priced), 0) AS balance
FROM s GROUP BY collaborator_id
