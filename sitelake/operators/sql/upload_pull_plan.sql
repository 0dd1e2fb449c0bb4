-- Selected production files (all window, default excludes) to copy to local: new or changed only.
WITH s AS (SELECT * FROM upload_files WHERE env = 'production' AND NOT (ends_with(regexp_extract(path, '[^/]*$', 0), '.pdf') OR ends_with(regexp_extract(path, '[^/]*$', 0), '.docx') OR ends_with(regexp_extract(path, '[^/]*$', 0), '.zip'))),
     t AS (SELECT * FROM upload_files WHERE env = 'local')
SELECT * FROM (
    SELECT s.site, s.path, s.size, s.mtime,
           CASE WHEN t.path IS NULL THEN 'new'
                WHEN s.size IS DISTINCT FROM t.size OR s.mtime IS DISTINCT FROM t.mtime THEN 'changed' END AS action
    FROM s LEFT JOIN t ON s.site = t.site AND s.path = t.path
    WHERE s.site IN (SELECT site FROM t))
WHERE action IS NOT NULL
