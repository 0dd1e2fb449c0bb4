-- Rows in, exact repeats removed, rows out and sites of each landed site table.
WITH s AS (
    SELECT 'site_posts' AS t, (SELECT count(*) FROM site_posts) AS n, (SELECT count(*) FROM (SELECT DISTINCT * FROM site_posts)) AS d, (SELECT count(DISTINCT site) FROM site_posts) AS k
    UNION ALL SELECT 'site_postmeta', (SELECT count(*) FROM site_postmeta), (SELECT count(*) FROM (SELECT DISTINCT * FROM site_postmeta)), (SELECT count(DISTINCT site) FROM site_postmeta)
    UNION ALL SELECT 'site_options', (SELECT count(*) FROM site_options), (SELECT count(*) FROM (SELECT DISTINCT * FROM site_options)), (SELECT count(DISTINCT site) FROM site_options)
    UNION ALL SELECT 'site_actions', (SELECT count(*) FROM site_actions), (SELECT count(*) FROM (SELECT DISTINCT * FROM site_actions)), (SELECT count(DISTINCT site) FROM site_actions)
    UNION ALL SELECT 'site_users', (SELECT count(*) FROM site_users), (SELECT count(*) FROM (SELECT DISTINCT * FROM site_users)), (SELECT count(DISTINCT site) FROM site_users)
    UNION ALL SELECT 'site_components', (SELECT count(*) FROM site_components), (SELECT count(*) FROM (SELECT DISTINCT * FROM site_components)), (SELECT count(DISTINCT site) FROM site_components)
    UNION ALL SELECT 'site_tables', (SELECT count(*) FROM site_tables), (SELECT count(*) FROM (SELECT DISTINCT * FROM site_tables)), (SELECT count(DISTINCT site) FROM site_tables))
SELECT t AS table_name, n::BIGINT AS rows_in, (n - d)::BIGINT AS duplicates_removed, d::BIGINT AS rows_out, k::BIGINT AS sites FROM s
