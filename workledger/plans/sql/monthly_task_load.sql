-- Collaborations per collaborator and month of the task start.
SELECT c.collaborator_id,
       CAST(date_trunc('month', t.start_date) AS DATE) AS month,
       count(*) AS task_count,
       count(*) > 15 AS over_quota
FROM collaborations c JOIN tasks t ON c.task_id = t.id
WHERE t.start_date IS NOT NULL
GROUP BY 1, 2
