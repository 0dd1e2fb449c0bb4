-- Bytes and files per first path component of each site's upload folder.
SELECT site, env, CASE WHEN strpos(path, '/') > 0 THEN substr(path, 1, strpos(path, '/') - 1) ELSE path END AS entry,
       sum(size)::BIGINT AS bytes, count(*)::BIGINT AS files
FROM upload_files GROUP BY ALL
