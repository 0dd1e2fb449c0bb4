-- Production files of sites with local files, marked new, changed (size or mtime) or same against local.
WITH s AS (SELECT * FROM upload_files WHERE env = 'production'),
     t AS (SELECT * FROM upload_files WHERE env = 'local')
SELECT s.site, s.path, s.size, s.mtime,
       CASE WHEN t.path IS NULL THEN 'new'
            WHEN s.size IS DISTINCT FROM t.size OR s.mtime IS DISTINCT FROM t.mtime THEN 'changed'
            ELSE 'same' END AS action
FROM s LEFT JOIN t ON s.site = t.site AND s.path = t.path
WHERE s.site IN (SELECT site FROM t)
