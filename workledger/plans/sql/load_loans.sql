-- Accepted loans numbered 1, 2, ... in loan_seq order, dates parsed, cancelled defaulted.
WITH l AS (
  SELECT *,
         CASE WHEN regexp_matches(loan_date, '^[0-9]{4}[/-][0-9]{1,2}[/-][0-9]{1,2}$')
              THEN CAST(try_strptime(regexp_replace(loan_date, '-', '/', 'g'), '%Y/%m/%d') AS DATE) END AS d
  FROM loans
), ok AS (
  SELECT * FROM l
  WHERE d IS NOT NULL
    AND bank_id IN (SELECT id FROM banks)
    AND lower(rtrim(national_id)) IN (SELECT lower(rtrim(national_id)) FROM persons)
    AND amount > 0 AND term > 0 AND term <= 32767
)
SELECT row_number() OVER (ORDER BY loan_seq) AS id, loan_seq, bank_id, national_id, d AS loan_date,
       amount, CAST(term AS SMALLINT) AS term, coalesce(cancelled, false) AS cancelled
FROM ok
