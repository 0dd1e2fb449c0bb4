-- _edit_lock and _edit_last rows whose leading number is before epoch 1706054400.
SELECT site, meta_id, post_id, meta_key, meta_value FROM site_postmeta
WHERE lower(meta_key) IN ('_edit_lock', '_edit_last') AND (CASE WHEN meta_value IS NULL THEN NULL ELSE coalesce(TRY_CAST(regexp_extract(meta_value, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1) AS DOUBLE), 0) END) < 1706054400
