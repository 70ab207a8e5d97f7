-- Logged rate changes, numbered in application order.
WITH r AS (
  SELECT c.request_id, c.requested_at, c.target_id AS task_type_id, c.new_rate,
         coalesce(lag(c.new_rate) OVER w, NULL) AS prev_rate,
         row_number() OVER w AS k, tt.base_rate
  FROM change_requests c JOIN task_types tt ON tt.id = c.target_id
  WHERE c.action = 'set_rate'
  WINDOW w AS (PARTITION BY c.target_id ORDER BY c.requested_at, c.request_id)
), b AS (
  SELECT *, CASE WHEN k = 1 THEN base_rate ELSE prev_rate END AS old_rate FROM r
)
SELECT row_number() OVER (ORDER BY requested_at, request_id) AS id, task_type_id,
       old_rate, CAST(timezone('UTC', requested_at) AS DATE) AS changed_on
FROM b
WHERE old_rate IS NOT NULL AND new_rate IS NOT NULL AND old_rate <> new_rate
