-- Strings over their declared length (trailing blanks not counted), small ints out of range.
SELECT DISTINCT * FROM (
  SELECT 'cities' AS table_name, 'bounds:name' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM cities WHERE length(rtrim(name)) > 100
  UNION ALL SELECT 'client_accounts' AS table_name, 'bounds:legal_name' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM client_accounts WHERE length(rtrim(legal_name)) > 50
  UNION ALL SELECT 'client_accounts' AS table_name, 'bounds:tax_id' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM client_accounts WHERE length(rtrim(tax_id)) > 13
  UNION ALL SELECT 'client_accounts' AS table_name, 'bounds:email' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM client_accounts WHERE length(rtrim(email)) > 100
  UNION ALL SELECT 'client_accounts' AS table_name, 'bounds:phone' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM client_accounts WHERE length(rtrim(phone)) > 20
  UNION ALL SELECT 'client_accounts' AS table_name, 'bounds:mobile' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM client_accounts WHERE length(rtrim(mobile)) > 20
  UNION ALL SELECT 'projects' AS table_name, 'bounds:id' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM projects WHERE length(rtrim(id)) > 5
  UNION ALL SELECT 'projects' AS table_name, 'bounds:name' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM projects WHERE length(rtrim(name)) > 100
  UNION ALL SELECT 'projects' AS table_name, 'bounds:description' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM projects WHERE length(rtrim(description)) > 512
  UNION ALL SELECT 'modules' AS table_name, 'bounds:name' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM modules WHERE length(rtrim(name)) > 50
  UNION ALL SELECT 'modules' AS table_name, 'bounds:description' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM modules WHERE length(rtrim(description)) > 512
  UNION ALL SELECT 'modules' AS table_name, 'bounds:project_id' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM modules WHERE length(rtrim(project_id)) > 5
  UNION ALL SELECT 'task_types' AS table_name, 'bounds:name' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM task_types WHERE length(rtrim(name)) > 50
  UNION ALL SELECT 'collaborators' AS table_name, 'bounds:first_name' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM collaborators WHERE length(rtrim(first_name)) > 100
  UNION ALL SELECT 'collaborators' AS table_name, 'bounds:last_name' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM collaborators WHERE length(rtrim(last_name)) > 100
  UNION ALL SELECT 'collaborators' AS table_name, 'bounds:kind' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM collaborators WHERE length(rtrim(kind)) > 1
  UNION ALL SELECT 'collaborators' AS table_name, 'bounds:address' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM collaborators WHERE length(rtrim(address)) > 250
  UNION ALL SELECT 'collaborators' AS table_name, 'bounds:email' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM collaborators WHERE length(rtrim(email)) > 250
  UNION ALL SELECT 'collaborators' AS table_name, 'bounds:mobile' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM collaborators WHERE length(rtrim(mobile)) > 50
  UNION ALL SELECT 'persons' AS table_name, 'bounds:national_id' AS constraint_name, national_id AS row_key FROM persons WHERE length(rtrim(national_id)) > 10
  UNION ALL SELECT 'persons' AS table_name, 'bounds:last_name' AS constraint_name, national_id AS row_key FROM persons WHERE length(rtrim(last_name)) > 50
  UNION ALL SELECT 'persons' AS table_name, 'bounds:first_name' AS constraint_name, national_id AS row_key FROM persons WHERE length(rtrim(first_name)) > 50
  UNION ALL SELECT 'banks' AS table_name, 'bounds:name' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM banks WHERE length(rtrim(name)) > 50
  UNION ALL SELECT 'banks' AS table_name, 'bounds:kind' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM banks WHERE length(rtrim(kind)) > 1
  UNION ALL SELECT 'loans' AS table_name, 'bounds:national_id' AS constraint_name, CAST(loan_seq AS VARCHAR) AS row_key FROM loans WHERE length(rtrim(national_id)) > 10
  UNION ALL SELECT 'modules' AS table_name, 'bounds:estimated_hours' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM modules WHERE estimated_hours < -32768 OR estimated_hours > 32767
  UNION ALL SELECT 'collaborations' AS table_name, 'bounds:hours' AS constraint_name, CASE WHEN task_id IS NULL OR collaborator_id IS NULL THEN NULL ELSE CAST(task_id AS VARCHAR) || '|' || CAST(collaborator_id AS VARCHAR) END AS row_key FROM collaborations WHERE hours < -32768 OR hours > 32767
  UNION ALL SELECT 'loans' AS table_name, 'bounds:term' AS constraint_name, CAST(loan_seq AS VARCHAR) AS row_key FROM loans WHERE term < -32768 OR term > 32767
)
