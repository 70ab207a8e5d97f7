-- All declared-constraint violations of the loans database, plus unreadable loan dates.
SELECT DISTINCT * FROM (
SELECT * FROM (SELECT DISTINCT * FROM (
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
))
UNION ALL
SELECT * FROM (SELECT table_name, constraint_name, row_key FROM (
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
))
UNION ALL
SELECT * FROM (SELECT DISTINCT * FROM (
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
))
UNION ALL
SELECT * FROM (SELECT DISTINCT * FROM (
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
))
UNION ALL
SELECT * FROM (SELECT DISTINCT * FROM (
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
))
UNION ALL
SELECT * FROM (SELECT 'loans' AS table_name, 'date_format:loan_date' AS constraint_name, CAST(loan_seq AS VARCHAR) AS row_key FROM loans WHERE loan_date IS NOT NULL AND (NOT regexp_matches(loan_date, '^[0-9]{4}[/-][0-9]{1,2}[/-][0-9]{1,2}$') OR try_strptime(regexp_replace(loan_date, '-', '/', 'g'), '%Y/%m/%d') IS NULL))
) WHERE table_name IN ('persons','banks','loans')
