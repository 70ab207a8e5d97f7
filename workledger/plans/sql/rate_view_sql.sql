-- Rows of the rate report labelled 'Alta'.
WITH r AS (
  SELECT tt.name,
         tt.base_rate,
         CAST(CAST(CAST(sum(c.hourly_rate) * 10000 AS HUGEINT) // NULLIF(count(c.hourly_rate), 0)
                   AS DECIMAL(38, 0)) * CAST(0.0001 AS DECIMAL(5, 4)) AS DECIMAL(19, 4)) AS avg_rate
  FROM collaborations c
  JOIN tasks t ON c.task_id = t.id
  JOIN task_types tt ON t.type_id = tt.id
  GROUP BY tt.name, tt.base_rate
), d AS (
  SELECT name, base_rate, avg_rate, CAST(avg_rate - base_rate AS DECIMAL(19, 4)) AS difference FROM r
), v AS (
  SELECT name, base_rate, avg_rate, difference,
         CASE WHEN difference < 500 THEN 'Poca'
              WHEN difference < 1000 THEN 'Mediana'
              WHEN difference >= 1000 THEN 'Alta' END AS variation
  FROM d
)
SELECT * FROM v WHERE variation = 'Alta'
