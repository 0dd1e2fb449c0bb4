-- Every catalog row labelled by name: core tables DANGER, queue tables CAUTION, disposable names SAFE, else CAUTION.
SELECT site, env, table_name, CASE WHEN table_name IN (db_prefix || 'posts', db_prefix || 'postmeta', db_prefix || 'comments', db_prefix || 'commentmeta', db_prefix || 'users', db_prefix || 'usermeta', db_prefix || 'options', db_prefix || 'terms', db_prefix || 'term_taxonomy', db_prefix || 'term_relationships', db_prefix || 'links') THEN 'DANGER'
     WHEN table_name IN (db_prefix || 'actionscheduler_actions', db_prefix || 'actionscheduler_logs', db_prefix || 'actionscheduler_groups', db_prefix || 'actionscheduler_claims') THEN 'CAUTION'
     WHEN contains(table_name, 'log') OR contains(table_name, 'cache') OR contains(table_name, 'backup') OR contains(table_name, 'trash') OR contains(table_name, 'transient') OR contains(table_name, 'stats') OR contains(table_name, 'analytics') OR contains(table_name, 'sessions') OR contains(table_name, 'temporary') THEN 'SAFE'
     ELSE 'CAUTION' END AS safety FROM site_tables
