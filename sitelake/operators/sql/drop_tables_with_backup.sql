-- The three largest tables of each site are dropped: without force only those that are not DANGER, with force all.
WITH n AS (
    SELECT 'posts' AS suffix, site, count(*) AS n FROM site_posts GROUP BY ALL UNION ALL SELECT 'postmeta', site, count(*) FROM site_postmeta GROUP BY ALL
    UNION ALL SELECT 'options', site, count(*) FROM site_options GROUP BY ALL UNION ALL SELECT 'users', site, count(*) FROM site_users GROUP BY ALL
    UNION ALL SELECT 'actionscheduler_actions', site, count(*) FROM site_actions GROUP BY ALL),
t AS (
    SELECT site, table_name, db_prefix, table_name[length(db_prefix) + 1:] AS suffix,
           row_number() OVER (PARTITION BY site ORDER BY coalesce(data_length, 0) + coalesce(index_length, 0) DESC, table_name) AS size_rank
    FROM site_tables WHERE env = 'production' AND table_type = 'BASE TABLE'),
d AS (
    SELECT force, t.site, table_name, coalesce(n, 0) AS n, size_rank <= 3 AND (force OR t.suffix = 'actionscheduler_actions') AS dropped
    FROM t CROSS JOIN (VALUES (false), (true)) AS f(force) LEFT JOIN n ON n.site = t.site AND n.suffix = t.suffix
    WHERE starts_with(table_name, db_prefix) AND t.suffix IN ('posts', 'postmeta', 'options', 'users', 'actionscheduler_actions'))
SELECT force, site, table_name, n AS rows_before, n AS rows_backed_up, dropped, CASE WHEN dropped THEN 0 ELSE n END AS rows_after FROM d
