-- Jobs per site and status with the oldest and newest scheduled date.
SELECT site, status, count(*)::BIGINT AS actions, min(scheduled_date_gmt) AS oldest, max(scheduled_date_gmt) AS newest
FROM site_actions GROUP BY site, status
