-- Mean paid rate per (name, base_rate), truncated toward zero to 4 places.
SELECT tt.name,
       tt.base_rate,
       CAST(CAST(CAST(sum(c.hourly_rate) * 10000 AS HUGEINT) // NULLIF(count(c.hourly_rate), 0)
                 AS DECIMAL(38, 0)) * CAST(0.0001 AS DECIMAL(5, 4)) AS DECIMAL(19, 4)) AS avg_rate
FROM collaborations c
JOIN tasks t ON c.task_id = t.id
JOIN task_types tt ON t.type_id = tt.id
GROUP BY tt.name, tt.base_rate
