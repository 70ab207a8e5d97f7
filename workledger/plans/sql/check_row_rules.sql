-- Rows breaking a declared row rule; unknown (NULL) passes.
SELECT DISTINCT * FROM (
  SELECT 'projects' AS table_name, 'cost_positive' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM projects WHERE NOT (estimated_cost > 0)
  UNION ALL SELECT 'modules' AS table_name, 'cost_positive' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM modules WHERE NOT (estimated_cost > 0)
  UNION ALL SELECT 'modules' AS table_name, 'hours_positive' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM modules WHERE NOT (estimated_hours > 0)
  UNION ALL SELECT 'modules' AS table_name, 'end_after_start' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM modules WHERE NOT (end_date >= start_date)
  UNION ALL SELECT 'modules' AS table_name, 'estimate_after_start' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM modules WHERE NOT (estimated_end_date >= start_date)
  UNION ALL SELECT 'tasks' AS table_name, 'start_before_end' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM tasks WHERE NOT (start_date <= end_date)
  UNION ALL SELECT 'collaborators' AS table_name, 'born_before_today' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM collaborators WHERE NOT (birth_date <= DATE '2026-01-01')
  UNION ALL SELECT 'collaborators' AS table_name, 'kind_allowed' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM collaborators WHERE NOT (upper(rtrim(kind)) IN ('I', 'E'))
  UNION ALL SELECT 'collaborators' AS table_name, 'email_or_mobile' AS constraint_name, CAST(id AS VARCHAR) AS row_key FROM collaborators WHERE NOT (email IS NOT NULL OR mobile IS NOT NULL)
  UNION ALL SELECT 'collaborations' AS table_name, 'hours_positive' AS constraint_name, CASE WHEN task_id IS NULL OR collaborator_id IS NULL THEN NULL ELSE CAST(task_id AS VARCHAR) || '|' || CAST(collaborator_id AS VARCHAR) END AS row_key FROM collaborations WHERE NOT (hours > 0)
  UNION ALL SELECT 'collaborations' AS table_name, 'rate_not_negative' AS constraint_name, CASE WHEN task_id IS NULL OR collaborator_id IS NULL THEN NULL ELSE CAST(task_id AS VARCHAR) || '|' || CAST(collaborator_id AS VARCHAR) END AS row_key FROM collaborations WHERE NOT (hourly_rate >= 0)
  UNION ALL SELECT 'persons' AS table_name, 'income_not_negative' AS constraint_name, national_id AS row_key FROM persons WHERE NOT (declared_income >= 0)
  UNION ALL SELECT 'loans' AS table_name, 'amount_positive' AS constraint_name, CAST(loan_seq AS VARCHAR) AS row_key FROM loans WHERE NOT (amount > 0)
  UNION ALL SELECT 'loans' AS table_name, 'term_positive' AS constraint_name, CAST(loan_seq AS VARCHAR) AS row_key FROM loans WHERE NOT (term > 0)
)
