-- Rows with NULL in a required column without a default.
SELECT DISTINCT * FROM (
  SELECT 'cities' AS table_name, 'not_null:id' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM cities WHERE id IS NULL
  UNION ALL SELECT 'cities' AS table_name, 'not_null:name' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM cities WHERE name IS NULL
  UNION ALL SELECT 'cities' AS table_name, 'not_null:country_id' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM cities WHERE country_id IS NULL
  UNION ALL SELECT 'client_accounts' AS table_name, 'not_null:id' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM client_accounts WHERE id IS NULL
  UNION ALL SELECT 'client_accounts' AS table_name, 'not_null:legal_name' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM client_accounts WHERE legal_name IS NULL
  UNION ALL SELECT 'client_accounts' AS table_name, 'not_null:tax_id' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM client_accounts WHERE tax_id IS NULL
  UNION ALL SELECT 'client_accounts' AS table_name, 'not_null:type_id' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM client_accounts WHERE type_id IS NULL
  UNION ALL SELECT 'projects' AS table_name, 'not_null:id' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM projects WHERE id IS NULL
  UNION ALL SELECT 'projects' AS table_name, 'not_null:client_id' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM projects WHERE client_id IS NULL
  UNION ALL SELECT 'projects' AS table_name, 'not_null:name' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM projects WHERE name IS NULL
  UNION ALL SELECT 'projects' AS table_name, 'not_null:estimated_cost' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM projects WHERE estimated_cost IS NULL
  UNION ALL SELECT 'projects' AS table_name, 'not_null:start_date' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM projects WHERE start_date IS NULL
  UNION ALL SELECT 'modules' AS table_name, 'not_null:id' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM modules WHERE id IS NULL
  UNION ALL SELECT 'modules' AS table_name, 'not_null:name' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM modules WHERE name IS NULL
  UNION ALL SELECT 'modules' AS table_name, 'not_null:estimated_cost' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM modules WHERE estimated_cost IS NULL
  UNION ALL SELECT 'modules' AS table_name, 'not_null:estimated_hours' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM modules WHERE estimated_hours IS NULL
  UNION ALL SELECT 'modules' AS table_name, 'not_null:project_id' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM modules WHERE project_id IS NULL
  UNION ALL SELECT 'task_types' AS table_name, 'not_null:id' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM task_types WHERE id IS NULL
  UNION ALL SELECT 'task_types' AS table_name, 'not_null:name' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM task_types WHERE name IS NULL
  UNION ALL SELECT 'tasks' AS table_name, 'not_null:id' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM tasks WHERE id IS NULL
  UNION ALL SELECT 'tasks' AS table_name, 'not_null:module_id' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM tasks WHERE module_id IS NULL
  UNION ALL SELECT 'tasks' AS table_name, 'not_null:type_id' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM tasks WHERE type_id IS NULL
  UNION ALL SELECT 'collaborators' AS table_name, 'not_null:id' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM collaborators WHERE id IS NULL
  UNION ALL SELECT 'collaborators' AS table_name, 'not_null:first_name' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM collaborators WHERE first_name IS NULL
  UNION ALL SELECT 'collaborators' AS table_name, 'not_null:last_name' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM collaborators WHERE last_name IS NULL
  UNION ALL SELECT 'collaborators' AS table_name, 'not_null:birth_date' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM collaborators WHERE birth_date IS NULL
  UNION ALL SELECT 'collaborators' AS table_name, 'not_null:kind' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM collaborators WHERE kind IS NULL
  UNION ALL SELECT 'collaborations' AS table_name, 'not_null:task_id' AS constraint_name, CASE WHEN task_id IS NULL OR collaborator_id IS NULL THEN NULL ELSE CAST(task_id AS VARCHAR) || '|' || CAST(collaborator_id AS VARCHAR) END AS row_key FROM collaborations WHERE task_id IS NULL
  UNION ALL SELECT 'collaborations' AS table_name, 'not_null:collaborator_id' AS constraint_name, CASE WHEN task_id IS NULL OR collaborator_id IS NULL THEN NULL ELSE CAST(task_id AS VARCHAR) || '|' || CAST(collaborator_id AS VARCHAR) END AS row_key FROM collaborations WHERE collaborator_id IS NULL
  UNION ALL SELECT 'collaborations' AS table_name, 'not_null:hours' AS constraint_name, CASE WHEN task_id IS NULL OR collaborator_id IS NULL THEN NULL ELSE CAST(task_id AS VARCHAR) || '|' || CAST(collaborator_id AS VARCHAR) END AS row_key FROM collaborations WHERE hours IS NULL
  UNION ALL SELECT 'collaborations' AS table_name, 'not_null:hourly_rate' AS constraint_name, CASE WHEN task_id IS NULL OR collaborator_id IS NULL THEN NULL ELSE CAST(task_id AS VARCHAR) || '|' || CAST(collaborator_id AS VARCHAR) END AS row_key FROM collaborations WHERE hourly_rate IS NULL
  UNION ALL SELECT 'persons' AS table_name, 'not_null:national_id' AS constraint_name, national_id AS row_key FROM persons WHERE national_id IS NULL
  UNION ALL SELECT 'persons' AS table_name, 'not_null:last_name' AS constraint_name, national_id AS row_key FROM persons WHERE last_name IS NULL
  UNION ALL SELECT 'persons' AS table_name, 'not_null:first_name' AS constraint_name, national_id AS row_key FROM persons WHERE first_name IS NULL
  UNION ALL SELECT 'persons' AS table_name, 'not_null:declared_income' AS constraint_name, national_id AS row_key FROM persons WHERE declared_income IS NULL
  UNION ALL SELECT 'banks' AS table_name, 'not_null:id' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM banks WHERE id IS NULL
  UNION ALL SELECT 'banks' AS table_name, 'not_null:name' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM banks WHERE name IS NULL
  UNION ALL SELECT 'banks' AS table_name, 'not_null:kind' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM banks WHERE kind IS NULL
  UNION ALL SELECT 'loans' AS table_name, 'not_null:bank_id' AS constraint_name, CAST(loan_seq AS VARCHAR) AS row_key FROM loans WHERE bank_id IS NULL
  UNION ALL SELECT 'loans' AS table_name, 'not_null:national_id' AS constraint_name, CAST(loan_seq AS VARCHAR) AS row_key FROM loans WHERE national_id IS NULL
  UNION ALL SELECT 'loans' AS table_name, 'not_null:loan_date' AS constraint_name, CAST(loan_seq AS VARCHAR) AS row_key FROM loans WHERE loan_date IS NULL
  UNION ALL SELECT 'loans' AS table_name, 'not_null:amount' AS constraint_name, CAST(loan_seq AS VARCHAR) AS row_key FROM loans WHERE amount IS NULL
  UNION ALL SELECT 'loans' AS table_name, 'not_null:term' AS constraint_name, CAST(loan_seq AS VARCHAR) AS row_key FROM loans WHERE term IS NULL
)
