-- Per site: expired transient timeouts, orphaned postmeta, auto-drafts before the 7-day cutoff
-- and _edit_lock rows before the cutoff epoch, as of 2024-01-31 00:00:00 UTC.
WITH sites AS (
    SELECT site FROM site_options UNION SELECT site FROM site_postmeta UNION SELECT site FROM site_posts
), t AS (
    SELECT site, count(*) AS n FROM site_options
    WHERE option_name ILIKE '_transient_timeout_%' AND (CASE WHEN option_value IS NULL THEN NULL ELSE coalesce(TRY_CAST(regexp_extract(option_value, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1) AS DOUBLE), 0) END) < 1706659200 GROUP BY site
), o AS (
    SELECT m.site, count(*) AS n FROM site_postmeta m
    WHERE NOT EXISTS (SELECT 1 FROM site_posts p WHERE p.site = m.site AND p.ID = m.post_id) GROUP BY m.site
), d AS (
    SELECT site, count(*) AS n FROM site_posts
    WHERE lower(post_status) = 'auto-draft' AND post_date < TIMESTAMP '2024-01-24 00:00:00' GROUP BY site
), l AS (
    SELECT site, count(*) AS n FROM site_postmeta
    WHERE lower(meta_key) = '_edit_lock' AND (CASE WHEN meta_value IS NULL THEN NULL ELSE coalesce(TRY_CAST(regexp_extract(meta_value, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1) AS DOUBLE), 0) END) < 1706054400 GROUP BY site
)
SELECT s.site, coalesce(t.n, 0)::BIGINT AS transients_expired, coalesce(o.n, 0)::BIGINT AS orphaned_postmeta,
       coalesce(d.n, 0)::BIGINT AS auto_drafts, coalesce(l.n, 0)::BIGINT AS edit_locks
FROM sites s LEFT JOIN t USING (site) LEFT JOIN o USING (site) LEFT JOIN d USING (site) LEFT JOIN l USING (site)
