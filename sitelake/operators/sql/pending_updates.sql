-- Per site with production components: plugin and theme updates available and whether core has one.
SELECT site,
       count(*) FILTER (WHERE kind = 'plugin' AND "update" = 'available')::BIGINT AS plugin_updates,
       count(*) FILTER (WHERE kind = 'theme' AND "update" = 'available')::BIGINT AS theme_updates,
       coalesce(bool_or(kind = 'core' AND "update" = 'available'), false) AS core_update
FROM site_components WHERE env = 'production' GROUP BY site
