-- Production and staging side by side per site with catalog rows in both: MB, posts, active plugins, transfer seconds.
WITH side AS (
    SELECT site, env,
           round(sum(CASE WHEN table_type = 'BASE TABLE' THEN coalesce(data_length, 0) + coalesce(index_length, 0) ELSE 0 END) / 1048576.0, 2)::DECIMAL(18,2) AS mb,
           coalesce(max(CASE WHEN table_name = db_prefix || 'posts' THEN coalesce(table_rows, 0) END), 0)::BIGINT AS posts
    FROM site_tables WHERE env IN ('production', 'staging') GROUP BY site, env),
act AS (
    SELECT site, env, count(*) FILTER (WHERE status = 'active')::BIGINT AS n
    FROM site_components WHERE kind = 'plugin' GROUP BY site, env),
home AS (SELECT site, max(option_value) AS home FROM site_options WHERE option_name = 'home' GROUP BY site)
SELECT s.site, h.home AS source_url, s.mb AS source_mb, t.mb AS target_mb, s.posts AS source_posts, t.posts AS target_posts,
       coalesce(a.n, 0)::BIGINT AS source_active_plugins, coalesce(b.n, 0)::BIGINT AS target_active_plugins,
       (floor(s.mb)::BIGINT // 5)::BIGINT AS transfer_seconds
FROM side s JOIN side t ON t.site = s.site AND t.env = 'staging'
     LEFT JOIN act a ON a.site = s.site AND a.env = 'production' LEFT JOIN act b ON b.site = s.site AND b.env = 'staging'
     LEFT JOIN home h ON h.site = s.site
WHERE s.env = 'production'
