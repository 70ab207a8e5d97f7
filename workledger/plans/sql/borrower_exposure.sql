-- Open debt of each person over all banks, and its share of the declared income.
WITH p AS (
  SELECT lower(rtrim(national_id)) AS k, min(national_id) AS national_id, min(declared_income) AS declared_income
  FROM persons GROUP BY ALL
), l AS (
  SELECT lower(rtrim(national_id)) AS k, count(*) AS open_loans, count(DISTINCT bank_id) AS bank_count, sum(amount) AS open_amount
  FROM loans
  WHERE regexp_matches(loan_date, '^[0-9]{4}[/-][0-9]{1,2}[/-][0-9]{1,2}$')
    AND try_strptime(regexp_replace(loan_date, '-', '/', 'g'), '%Y/%m/%d') IS NOT NULL
    AND bank_id IN (SELECT id FROM banks) AND amount > 0 AND term > 0 AND term <= 32767 AND cancelled IS NOT TRUE
  GROUP BY ALL
)
SELECT national_id, open_loans, bank_count, open_amount, declared_income,
       CASE WHEN declared_income > 0 THEN CAST(open_amount AS DOUBLE) / CAST(declared_income AS DOUBLE) END AS income_share
FROM p JOIN l USING (k)
