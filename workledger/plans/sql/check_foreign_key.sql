-- Rows whose non-NULL reference names no parent row.
SELECT DISTINCT * FROM (
  SELECT 'client_accounts' AS table_name, 'foreign_key:city_id' AS constraint_name, CAST(x.id AS VARCHAR) AS row_key FROM client_accounts x WHERE x.city_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cities y WHERE x.city_id = y.id)
  UNION ALL SELECT 'projects' AS table_name, 'foreign_key:client_id' AS constraint_name, CAST(x.id AS VARCHAR) AS row_key FROM projects x WHERE x.client_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM client_accounts y WHERE x.client_id = y.id)
  UNION ALL SELECT 'modules' AS table_name, 'foreign_key:project_id' AS constraint_name, CAST(x.id AS VARCHAR) AS row_key FROM modules x WHERE x.project_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM projects y WHERE lower(rtrim(x.project_id)) = lower(rtrim(y.id)))
  UNION ALL SELECT 'tasks' AS table_name, 'foreign_key:module_id' AS constraint_name, CAST(x.id AS VARCHAR) AS row_key FROM tasks x WHERE x.module_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM modules y WHERE x.module_id = y.id)
  UNION ALL SELECT 'tasks' AS table_name, 'foreign_key:type_id' AS constraint_name, CAST(x.id AS VARCHAR) AS row_key FROM tasks x WHERE x.type_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM task_types y WHERE x.type_id = y.id)
  UNION ALL SELECT 'collaborators' AS table_name, 'foreign_key:city_id' AS constraint_name, CAST(x.id AS VARCHAR) AS row_key FROM collaborators x WHERE x.city_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cities y WHERE x.city_id = y.id)
  UNION ALL SELECT 'collaborations' AS table_name, 'foreign_key:task_id' AS constraint_name, CASE WHEN x.task_id IS NULL OR x.collaborator_id IS NULL THEN NULL ELSE CAST(x.task_id AS VARCHAR) || '|' || CAST(x.collaborator_id AS VARCHAR) END AS row_key FROM collaborations x WHERE x.task_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tasks y WHERE x.task_id = y.id)
  UNION ALL SELECT 'collaborations' AS table_name, 'foreign_key:collaborator_id' AS constraint_name, CASE WHEN x.task_id IS NULL OR x.collaborator_id IS NULL THEN NULL ELSE CAST(x.task_id AS VARCHAR) || '|' || CAST(x.collaborator_id AS VARCHAR) END AS row_key FROM collaborations x WHERE x.collaborator_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM collaborators y WHERE x.collaborator_id = y.id)
  UNION ALL SELECT 'loans' AS table_name, 'foreign_key:bank_id' AS constraint_name, CAST(x.loan_seq AS VARCHAR) AS row_key FROM loans x WHERE x.bank_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM banks y WHERE x.bank_id = y.id)
  UNION ALL SELECT 'loans' AS table_name, 'foreign_key:national_id' AS constraint_name, CAST(x.loan_seq AS VARCHAR) AS row_key FROM loans x WHERE x.national_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM persons y WHERE lower(rtrim(x.national_id)) = lower(rtrim(y.national_id)))
)
