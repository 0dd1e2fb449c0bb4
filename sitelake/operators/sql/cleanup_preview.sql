-- The single-site preview's nine counts per site and its estimated bytes saved.
WITH sites AS (
    SELECT site FROM site_options UNION SELECT site FROM site_postmeta UNION SELECT site FROM site_posts
    UNION SELECT site FROM site_actions UNION SELECT site FROM site_tables
), t AS (
    SELECT site, count(*) AS n FROM site_options
    WHERE option_name ILIKE '_transient_timeout_%' AND (CASE WHEN option_value IS NULL THEN NULL ELSE coalesce(TRY_CAST(regexp_extract(option_value, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1) AS DOUBLE), 0) END) < 1706659200 GROUP BY site
), o AS (
    SELECT m.site, count(*) AS n FROM site_postmeta m
    WHERE NOT EXISTS (SELECT 1 FROM site_posts p WHERE p.site = m.site AND p.ID = m.post_id) GROUP BY m.site
), d AS (
    SELECT site, count(*) AS n FROM site_posts
    WHERE lower(post_status) = 'auto-draft' AND post_date < TIMESTAMP '2024-01-24 00:00:00' GROUP BY site
), m AS (
    SELECT site, count(*) FILTER (WHERE lower(meta_key) = '_edit_lock') AS locks,
           count(*) FILTER (WHERE meta_key ILIKE '_seopress_%') AS seo,
           count(*) FILTER (WHERE lower(meta_key) = '_jetpack_related_posts_cache') AS jet
    FROM site_postmeta GROUP BY site
), f AS (
    SELECT site, count(*) AS n FROM site_actions WHERE lower(status) = 'failed' GROUP BY site
), c AS (
    SELECT site,
           max(CASE WHEN table_name = db_prefix || 'gravitysmtp_events' THEN coalesce(table_rows, 0) END) AS g,
           max(CASE WHEN table_name = db_prefix || 'ewwwio_images' THEN coalesce(table_rows, 0) END) AS e
    FROM site_tables WHERE env = 'production' GROUP BY site
)
SELECT s.site, coalesce(t.n, 0)::BIGINT AS expired_transients, coalesce(o.n, 0)::BIGINT AS orphaned_postmeta,
       coalesce(d.n, 0)::BIGINT AS auto_drafts, coalesce(m.locks, 0)::BIGINT AS edit_locks,
       coalesce(f.n, 0)::BIGINT AS failed_actions, coalesce(m.seo, 0)::BIGINT AS seopress_meta,
       coalesce(m.jet, 0)::BIGINT AS jetpack_cache, coalesce(c.g, 0)::BIGINT AS gravitysmtp_events,
       coalesce(c.e, 0)::BIGINT AS ewww_images,
       (100 * coalesce(o.n, 0) + 50 * coalesce(d.n, 0) + 20 * coalesce(t.n, 0))::BIGINT AS estimated_bytes
FROM sites s LEFT JOIN t USING (site) LEFT JOIN o USING (site) LEFT JOIN d USING (site) LEFT JOIN m USING (site)
     LEFT JOIN f USING (site) LEFT JOIN c USING (site)
