-- Tasks with requested deletions turned into deactivations.
SELECT t.id, t.module_id, t.type_id, t.start_date, t.end_date,
       CASE WHEN t.id IN (SELECT target_id FROM change_requests
                          WHERE action = 'delete_task' AND target_id IS NOT NULL)
            THEN false ELSE t.active END AS active,
       t.entered_at
FROM tasks t
