-- Production files in the 'all' window without *.pdf, *.docx or *.zip names (case-sensitive).
SELECT site, path, size, mtime FROM upload_files WHERE env = 'production' AND NOT (ends_with(regexp_extract(path, '[^/]*$', 0), '.pdf') OR ends_with(regexp_extract(path, '[^/]*$', 0), '.docx') OR ends_with(regexp_extract(path, '[^/]*$', 0), '.zip'))
