-- Completed or canceled jobs last attempted before 2023-12-31 00:00:00 (31 days before 2024-01-31).
SELECT site, action_id, hook, status, last_attempt_gmt FROM site_actions
WHERE lower(status) IN ('complete', 'canceled') AND last_attempt_gmt < TIMESTAMP '2023-12-31 00:00:00'
