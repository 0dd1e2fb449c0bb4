-- Rows per site of each site database table, repeated rows included.
SELECT 'site_posts' AS table_name, site, count(*)::BIGINT AS rows FROM site_posts GROUP BY site
UNION ALL SELECT 'site_postmeta', site, count(*)::BIGINT FROM site_postmeta GROUP BY site
UNION ALL SELECT 'site_options', site, count(*)::BIGINT FROM site_options GROUP BY site
UNION ALL SELECT 'site_actions', site, count(*)::BIGINT FROM site_actions GROUP BY site
UNION ALL SELECT 'site_users', site, count(*)::BIGINT FROM site_users GROUP BY site
