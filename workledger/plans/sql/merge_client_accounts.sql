-- One account per client: accounts linked by legal name or tax id, directly or through others.
WITH RECURSIVE a AS (
  SELECT *, lower(rtrim(legal_name)) AS n, lower(rtrim(tax_id)) AS x FROM client_accounts
), e AS (
  SELECT a.id, b.id AS other FROM a JOIN a b ON a.n = b.n UNION SELECT a.id, b.id FROM a JOIN a b ON a.x = b.x
), r AS (
  SELECT id, id AS reached FROM a UNION SELECT r.id, e.other FROM r JOIN e ON r.reached = e.id
), g AS (
  SELECT id, min(reached) AS root FROM r GROUP BY id
)
SELECT g.root AS id, arg_min(legal_name, a.id) AS legal_name, arg_min(tax_id, a.id) AS tax_id, arg_min(email, a.id) AS email,
       arg_min(phone, a.id) AS phone, arg_min(mobile, a.id) AS mobile, arg_min(type_id, a.id) AS type_id,
       arg_min(city_id, a.id) AS city_id, list(a.id ORDER BY a.id) AS merged_ids,
       CAST(sum((SELECT count(*) FROM projects p WHERE p.client_id = a.id)) AS BIGINT) AS project_count
FROM a JOIN g USING (id) GROUP BY g.root
