-- Keys held by two or more rows or containing NULL, with their number of rows.
SELECT 'cities' AS table_name, 'primary_key' AS constraint_name, CAST(id AS VARCHAR) AS row_key, count(*) AS copies FROM cities GROUP BY id HAVING count(*) >= 2 OR id IS NULL
UNION ALL
SELECT 'client_accounts' AS table_name, 'primary_key' AS constraint_name, CAST(id AS VARCHAR) AS row_key, count(*) AS copies FROM client_accounts GROUP BY id HAVING count(*) >= 2 OR id IS NULL
UNION ALL
SELECT 'projects' AS table_name, 'primary_key' AS constraint_name, min(id) AS row_key, count(*) AS copies FROM projects GROUP BY lower(rtrim(id)) HAVING count(*) >= 2 OR lower(rtrim(id)) IS NULL
UNION ALL
SELECT 'modules' AS table_name, 'primary_key' AS constraint_name, CAST(id AS VARCHAR) AS row_key, count(*) AS copies FROM modules GROUP BY id HAVING count(*) >= 2 OR id IS NULL
UNION ALL
SELECT 'task_types' AS table_name, 'primary_key' AS constraint_name, CAST(id AS VARCHAR) AS row_key, count(*) AS copies FROM task_types GROUP BY id HAVING count(*) >= 2 OR id IS NULL
UNION ALL
SELECT 'tasks' AS table_name, 'primary_key' AS constraint_name, CAST(id AS VARCHAR) AS row_key, count(*) AS copies FROM tasks GROUP BY id HAVING count(*) >= 2 OR id IS NULL
UNION ALL
SELECT 'collaborators' AS table_name, 'primary_key' AS constraint_name, CAST(id AS VARCHAR) AS row_key, count(*) AS copies FROM collaborators GROUP BY id HAVING count(*) >= 2 OR id IS NULL
UNION ALL
SELECT 'collaborations' AS table_name, 'primary_key' AS constraint_name, CASE WHEN task_id IS NULL OR collaborator_id IS NULL THEN NULL ELSE CAST(task_id AS VARCHAR) || '|' || CAST(collaborator_id AS VARCHAR) END AS row_key, count(*) AS copies FROM collaborations GROUP BY 3 HAVING count(*) >= 2 OR row_key IS NULL
UNION ALL
SELECT 'persons' AS table_name, 'primary_key' AS constraint_name, min(national_id) AS row_key, count(*) AS copies FROM persons GROUP BY lower(rtrim(national_id)) HAVING count(*) >= 2 OR lower(rtrim(national_id)) IS NULL
UNION ALL
SELECT 'banks' AS table_name, 'primary_key' AS constraint_name, CAST(id AS VARCHAR) AS row_key, count(*) AS copies FROM banks GROUP BY id HAVING count(*) >= 2 OR id IS NULL
UNION ALL
SELECT 'loans' AS table_name, 'primary_key' AS constraint_name, CAST(loan_seq AS VARCHAR) AS row_key, count(*) AS copies FROM loans GROUP BY loan_seq HAVING count(*) >= 2 OR loan_seq IS NULL
