-- Accepted loans per bank and month: number, amount and cancelled ones.
WITH l AS (
  SELECT *,
         CASE WHEN regexp_matches(loan_date, '^[0-9]{4}[/-][0-9]{1,2}[/-][0-9]{1,2}$')
              THEN CAST(try_strptime(regexp_replace(loan_date, '-', '/', 'g'), '%Y/%m/%d') AS DATE) END AS d
  FROM loans
)
SELECT bank_id, CAST(date_trunc('month', d) AS DATE) AS month, count(*) AS loans,
       CAST(sum(amount) AS DECIMAL(38, 4)) AS amount,
       count(*) FILTER (WHERE coalesce(cancelled, false)) AS cancelled
FROM l
WHERE d IS NOT NULL
  AND bank_id IN (SELECT id FROM banks)
  AND lower(rtrim(national_id)) IN (SELECT lower(rtrim(national_id)) FROM persons)
  AND amount > 0 AND term > 0 AND term <= 32767
GROUP BY 1, 2
