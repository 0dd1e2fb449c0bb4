-- Production plugin log base tables named prefix || one of the five names, with their rows.
SELECT site, table_name, coalesce(table_rows, 0)::BIGINT AS rows_removed FROM site_tables
WHERE env = 'production' AND table_type = 'BASE TABLE'
  AND table_name IN (db_prefix || 'seopress_content_analysis', db_prefix || 'seopress_significant_keywords',
                     db_prefix || 'gravitysmtp_events', db_prefix || 'ewwwio_images', db_prefix || 'aiowps_events')
