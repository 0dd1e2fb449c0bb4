-- Rows removed per profile, site and rule, each row under the first rule of its profile that removes it.
WITH sites AS (
    SELECT site FROM site_options UNION SELECT site FROM site_actions UNION SELECT site FROM site_posts
    UNION SELECT site FROM site_postmeta UNION SELECT site FROM site_tables),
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
hits AS (
    SELECT 'full' AS profile, site, 'expired_transients' AS rule, 1 AS n FROM opt WHERE expired
    UNION ALL SELECT 'full', site, CASE WHEN finished THEN 'finished_actions' ELSE 'failed_actions' END, 1 FROM act WHERE finished OR failed
    UNION ALL SELECT 'full', site, 'stale_auto_drafts', 1 FROM pst WHERE draft
    UNION ALL SELECT 'full', site, CASE WHEN orphan THEN 'orphaned_meta' WHEN marker THEN 'stale_edit_markers'
                                        WHEN pattern THEN 'purge_meta_patterns' ELSE 'purge_meta_keys' END, 1
              FROM met WHERE orphan OR marker OR pattern OR bloat
    UNION ALL SELECT 'full', site, 'truncate_tables', n FROM trunc
    UNION ALL SELECT 'safe', site, 'expired_transients', 1 FROM opt WHERE expired
    UNION ALL SELECT 'safe', site, 'stale_auto_drafts', 1 FROM pst WHERE draft
    UNION ALL SELECT 'safe', site, CASE WHEN orphan THEN 'orphaned_meta' ELSE 'stale_edit_markers' END, 1
              FROM met WHERE orphan OR lock),
rules(profile, rule) AS (VALUES ('full', 'expired_transients'), ('full', 'finished_actions'), ('full', 'failed_actions'),
    ('full', 'orphaned_meta'), ('full', 'stale_auto_drafts'), ('full', 'stale_edit_markers'), ('full', 'purge_meta_patterns'),
    ('full', 'purge_meta_keys'), ('full', 'truncate_tables'), ('safe', 'expired_transients'), ('safe', 'orphaned_meta'),
    ('safe', 'stale_auto_drafts'), ('safe', 'stale_edit_markers'))
SELECT r.profile, s.site, r.rule, coalesce(sum(h.n), 0)::BIGINT AS rows_removed
FROM sites s CROSS JOIN rules r LEFT JOIN hits h ON h.profile = r.profile AND h.site = s.site AND h.rule = r.rule
GROUP BY r.profile, s.site, r.rule
