-- Files, bytes and newest mtime per YYYY/MM upload folder.
SELECT site, env, substr(path, 1, 7) AS folder, count(*)::BIGINT AS files, sum(size)::BIGINT AS bytes,
       max(mtime) AS newest_mtime
FROM upload_files WHERE regexp_matches(path, '^[0-9]{4}/[0-9]{2}/') GROUP BY ALL
