-- Per production plugin name: distinct sites installed, active, with an update, with an unreadable version.
SELECT name, count(DISTINCT site)::BIGINT AS installed,
       count(DISTINCT site) FILTER (WHERE status = 'active')::BIGINT AS active,
       count(DISTINCT site) FILTER (WHERE "update" = 'available')::BIGINT AS updates,
       count(DISTINCT site) FILTER (WHERE version IS NULL)::BIGINT AS unreadable_version
FROM site_components WHERE env = 'production' AND kind = 'plugin' GROUP BY name
