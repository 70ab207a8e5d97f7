-- Projects wholly inside 2021-01-01 .. 2023-12-31.
SELECT * FROM projects
WHERE start_date >= DATE '2021-01-01' AND end_date <= DATE '2023-12-31'
