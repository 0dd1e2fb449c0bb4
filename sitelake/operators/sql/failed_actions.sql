-- Queue jobs in failed state, of any age.
SELECT site, action_id, hook, status, scheduled_date_gmt, last_attempt_gmt FROM site_actions
WHERE lower(status) = 'failed'
