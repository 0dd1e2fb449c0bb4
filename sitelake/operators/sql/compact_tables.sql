-- Rows before and after compaction of postmeta and posts.
SELECT 'site_postmeta' AS table_name, count(*)::BIGINT AS rows_before, count(*)::BIGINT AS rows_after FROM site_postmeta
UNION ALL
SELECT 'site_posts', count(*)::BIGINT, count(*)::BIGINT FROM site_posts
