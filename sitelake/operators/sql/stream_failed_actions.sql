-- Failed jobs with an attempt time, per site, attempt day and hook, with the latest failure.
SELECT site, CAST(last_attempt_gmt AS DATE) AS day, hook, count(*)::BIGINT AS failed, max(last_attempt_gmt) AS last_failure
FROM site_actions WHERE lower(status) = 'failed' AND last_attempt_gmt IS NOT NULL GROUP BY ALL
