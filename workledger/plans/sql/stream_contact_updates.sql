-- Client accounts after the streamed contact requests (latest per client and type wins).
WITH r AS (
  SELECT target_id, contact_type, value,
         row_number() OVER (PARTITION BY target_id, contact_type
                            ORDER BY requested_at DESC, request_id DESC) AS rn
  FROM change_requests
  WHERE action = 'set_contact' AND contact_type IN (1, 2, 3) AND target_id IS NOT NULL
), w AS (SELECT * FROM r WHERE rn = 1)
SELECT c.id, c.legal_name, c.tax_id,
       CASE WHEN e.target_id IS NOT NULL THEN e.value ELSE c.email END AS email,
       CASE WHEN p.target_id IS NOT NULL THEN p.value ELSE c.phone END AS phone,
       CASE WHEN m.target_id IS NOT NULL THEN m.value ELSE c.mobile END AS mobile,
       c.type_id, c.city_id
FROM client_accounts c
LEFT JOIN w e ON e.target_id = c.id AND e.contact_type = 1
LEFT JOIN w p ON p.target_id = c.id AND p.contact_type = 2
LEFT JOIN w m ON m.target_id = c.id AND m.contact_type = 3
