-- Staging and local files with no production file at the same site and path.
SELECT site, env, path, size, mtime FROM upload_files u
WHERE env IN ('staging', 'local')
  AND NOT EXISTS (SELECT 1 FROM upload_files p WHERE p.env = 'production' AND p.site = u.site AND p.path = u.path)
