-- Production base tables grouped by unprefixed name and safety: sites, MB (rounded per table) and rows.
WITH t AS (
    SELECT site, CASE WHEN starts_with(table_name, db_prefix) THEN substr(table_name, length(db_prefix) + 1)
                      ELSE table_name END AS base_name,
           CASE WHEN table_name IN (db_prefix || 'posts', db_prefix || 'postmeta', db_prefix || 'comments', db_prefix || 'commentmeta', db_prefix || 'users', db_prefix || 'usermeta', db_prefix || 'options', db_prefix || 'terms', db_prefix || 'term_taxonomy', db_prefix || 'term_relationships', db_prefix || 'links') THEN 'DANGER'
     WHEN table_name IN (db_prefix || 'actionscheduler_actions', db_prefix || 'actionscheduler_logs', db_prefix || 'actionscheduler_groups', db_prefix || 'actionscheduler_claims') THEN 'CAUTION'
     WHEN contains(table_name, 'log') OR contains(table_name, 'cache') OR contains(table_name, 'backup') OR contains(table_name, 'trash') OR contains(table_name, 'transient') OR contains(table_name, 'stats') OR contains(table_name, 'analytics') OR contains(table_name, 'sessions') OR contains(table_name, 'temporary') THEN 'SAFE'
     ELSE 'CAUTION' END AS safety, round((coalesce(data_length, 0) + coalesce(index_length, 0)) / 1048576.0, 2)::DECIMAL(18,2) AS size_mb, coalesce(table_rows, 0) AS r
    FROM site_tables WHERE env = 'production' AND table_type = 'BASE TABLE')
SELECT base_name, safety, count(DISTINCT site)::BIGINT AS sites, sum(size_mb)::DECIMAL(18,2) AS total_mb,
       sum(r)::BIGINT AS total_rows
FROM t GROUP BY base_name, safety
