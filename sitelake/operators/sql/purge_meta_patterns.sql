-- Postmeta rows whose key is LIKE a transient or SEO plugin pattern, ignoring case.
SELECT site, meta_id, post_id, meta_key, meta_value FROM site_postmeta
WHERE meta_key ILIKE '_transient_%' OR meta_key ILIKE '_site_transient_%' OR meta_key ILIKE '_seopress_%'
