-- Per site with SAFE tables: candidates per class, planned drops and MB freed for the 'all-safe' selection.
WITH t AS (
    SELECT site, round((coalesce(data_length, 0) + coalesce(index_length, 0)) / 1048576.0, 2)::DECIMAL(18,2) AS size_mb, CASE WHEN table_name IN (db_prefix || 'posts', db_prefix || 'postmeta', db_prefix || 'comments', db_prefix || 'commentmeta', db_prefix || 'users', db_prefix || 'usermeta', db_prefix || 'options', db_prefix || 'terms', db_prefix || 'term_taxonomy', db_prefix || 'term_relationships', db_prefix || 'links') THEN 'DANGER'
     WHEN table_name IN (db_prefix || 'actionscheduler_actions', db_prefix || 'actionscheduler_logs', db_prefix || 'actionscheduler_groups', db_prefix || 'actionscheduler_claims') THEN 'CAUTION'
     WHEN contains(table_name, 'log') OR contains(table_name, 'cache') OR contains(table_name, 'backup') OR contains(table_name, 'trash') OR contains(table_name, 'transient') OR contains(table_name, 'stats') OR contains(table_name, 'analytics') OR contains(table_name, 'sessions') OR contains(table_name, 'temporary') THEN 'SAFE'
     ELSE 'CAUTION' END AS safety
    FROM site_tables WHERE env = 'production' AND table_type = 'BASE TABLE')
SELECT site, count(*)::BIGINT AS safe, 0::BIGINT AS caution, 0::BIGINT AS danger, count(*)::BIGINT AS planned,
       sum(size_mb)::DECIMAL(18,2) AS mb_freed
FROM t WHERE safety = 'SAFE' GROUP BY site
