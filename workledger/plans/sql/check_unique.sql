-- Client accounts whose legal name or tax id is shared with another account.
SELECT DISTINCT 'client_accounts' AS table_name, 'unique:legal_name' AS constraint_name,
       CAST(a.id AS VARCHAR) AS row_key
FROM client_accounts a
WHERE lower(rtrim(a.legal_name)) IN (
  SELECT lower(rtrim(legal_name)) FROM client_accounts WHERE legal_name IS NOT NULL
  GROUP BY 1 HAVING count(*) >= 2)
UNION
SELECT DISTINCT 'client_accounts', 'unique:tax_id', CAST(a.id AS VARCHAR)
FROM client_accounts a
WHERE lower(rtrim(a.tax_id)) IN (
  SELECT lower(rtrim(tax_id)) FROM client_accounts WHERE tax_id IS NOT NULL
  GROUP BY 1 HAVING count(*) >= 2)
