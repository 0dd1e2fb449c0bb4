-- Expired transient timeout rows and their paired value rows, as of 2024-01-31 00:00:00 UTC.
WITH timeouts AS (
    SELECT * FROM site_options
    WHERE option_name ILIKE '_transient_timeout_%' AND (CASE WHEN option_value IS NULL THEN NULL ELSE coalesce(TRY_CAST(regexp_extract(option_value, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1) AS DOUBLE), 0) END) < 1706659200
)
SELECT site, option_id, option_name, option_value, 'timeout' AS role FROM timeouts
UNION ALL
SELECT o.site, o.option_id, o.option_name, o.option_value, 'value' AS role FROM site_options o
WHERE EXISTS (SELECT 1 FROM timeouts t WHERE t.site = o.site
              AND lower(o.option_name) = lower('_transient_' || substr(t.option_name, 20)))
  AND NOT (o.option_name ILIKE '_transient_timeout_%' AND coalesce((CASE WHEN o.option_value IS NULL THEN NULL ELSE coalesce(TRY_CAST(regexp_extract(o.option_value, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1) AS DOUBLE), 0) END) < 1706659200, false))
