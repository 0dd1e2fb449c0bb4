-- Per site: rows before and after a full cleanup, emptied plugin log rows and active plugins before and after.
WITH sites AS (
    SELECT site FROM site_options UNION SELECT site FROM site_actions UNION SELECT site FROM site_posts
    UNION SELECT site FROM site_postmeta UNION SELECT site FROM site_tables UNION SELECT site FROM site_components),
timeouts AS (
    SELECT site, option_name FROM site_options
    WHERE option_name ILIKE '_transient_timeout_%' AND coalesce((CASE WHEN option_value IS NULL THEN NULL ELSE coalesce(TRY_CAST(regexp_extract(option_value, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1) AS DOUBLE), 0) END) < 1706659200, false)),
opt AS (
    SELECT o.*, (o.option_name ILIKE '_transient_timeout_%' AND coalesce((CASE WHEN o.option_value IS NULL THEN NULL ELSE coalesce(TRY_CAST(regexp_extract(o.option_value, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1) AS DOUBLE), 0) END) < 1706659200, false))
                OR EXISTS (SELECT 1 FROM timeouts t WHERE t.site = o.site
                           AND lower(o.option_name) = lower('_transient_' || substr(t.option_name, 20))) AS expired
    FROM site_options o),
act AS (
    SELECT *, coalesce(lower(status) IN ('complete', 'canceled') AND last_attempt_gmt < TIMESTAMP '2023-12-31 00:00:00', false) AS finished,
           coalesce(lower(status) = 'failed', false) AS failed
    FROM site_actions),
pst AS (SELECT *, coalesce(lower(post_status) = 'auto-draft' AND post_date < TIMESTAMP '2024-01-24 00:00:00', false) AS draft FROM site_posts),
met AS (
    SELECT m.*, NOT EXISTS (SELECT 1 FROM site_posts p WHERE p.site = m.site AND p.ID = m.post_id) AS orphan,
           coalesce(lower(meta_key) IN ('_edit_lock', '_edit_last') AND (CASE WHEN meta_value IS NULL THEN NULL ELSE coalesce(TRY_CAST(regexp_extract(meta_value, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1) AS DOUBLE), 0) END) < 1706054400, false) AS marker,
           coalesce(lower(meta_key) = '_edit_lock' AND (CASE WHEN meta_value IS NULL THEN NULL ELSE coalesce(TRY_CAST(regexp_extract(meta_value, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1) AS DOUBLE), 0) END) < 1706054400, false) AS lock,
           coalesce(meta_key ILIKE '_transient_%' OR meta_key ILIKE '_site_transient_%' OR meta_key ILIKE '_seopress_%', false) AS pattern,
           coalesce(lower(meta_key) IN ('_jetpack_related_posts_cache', '_last_editor_used_jetpack', '_wpas_done_all',
                                        'dmc_show_full_article', '_dmc_show_full_article'), false) AS bloat
    FROM site_postmeta m),
trunc AS (
    SELECT site, coalesce(table_rows, 0) AS n FROM site_tables
    WHERE env = 'production' AND table_type = 'BASE TABLE'
      AND table_name IN (db_prefix || 'seopress_content_analysis', db_prefix || 'seopress_significant_keywords',
                         db_prefix || 'gravitysmtp_events', db_prefix || 'ewwwio_images', db_prefix || 'aiowps_events')),
pl AS (SELECT * FROM site_components WHERE env = 'production' AND kind = 'plugin'),
per AS (
    SELECT s.site,
        (SELECT count(*) FROM pst WHERE pst.site = s.site) AS posts_before,
        (SELECT count(*) FROM pst WHERE pst.site = s.site AND NOT draft) AS posts_after,
        (SELECT count(*) FROM met WHERE met.site = s.site) AS postmeta_before,
        (SELECT count(*) FROM met WHERE met.site = s.site AND NOT (orphan OR marker OR pattern OR bloat)) AS postmeta_after,
        (SELECT count(*) FROM opt WHERE opt.site = s.site) AS options_before,
        (SELECT count(*) FROM opt WHERE opt.site = s.site AND NOT expired) AS options_after,
        (SELECT count(*) FROM act WHERE act.site = s.site) AS actions_before,
        (SELECT count(*) FROM act WHERE act.site = s.site AND NOT (finished OR failed)) AS actions_after,
        (SELECT coalesce(sum(n), 0) FROM trunc WHERE trunc.site = s.site) AS truncated_rows,
        (SELECT count(*) FROM pl WHERE pl.site = s.site AND status = 'active') AS active_plugins_before,
        (SELECT count(*) FROM pl WHERE pl.site = s.site AND status = 'active' AND name NOT IN ('jetpack', 'google-listings-and-ads',
            'woocommerce-services', 'official-mailerlite-sign-up-forms', 'woo-mailerlite', 'gravitysmtp', 'wp-seopress',
            'wp-seopress-pro', 'akismet', 'instagram-feed', 'feeds-for-youtube', 'acf-theme-code-pro'))
          + (SELECT count(*) FROM pl WHERE pl.site = s.site AND name = 'query-monitor' AND status <> 'active') AS active_plugins_after
    FROM sites s)
SELECT site, posts_before::BIGINT AS posts_before, posts_after::BIGINT AS posts_after,
       postmeta_before::BIGINT AS postmeta_before, postmeta_after::BIGINT AS postmeta_after,
       options_before::BIGINT AS options_before, options_after::BIGINT AS options_after,
       actions_before::BIGINT AS actions_before, actions_after::BIGINT AS actions_after,
       truncated_rows::BIGINT AS truncated_rows, active_plugins_before::BIGINT AS active_plugins_before,
       active_plugins_after::BIGINT AS active_plugins_after
FROM per
