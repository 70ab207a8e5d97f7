-- Client accounts with city ids naming no city set to NULL.
SELECT c.id, CASE WHEN c.city_id IN (SELECT id FROM cities) THEN c.city_id END AS city_id
FROM client_accounts c
