-- Meta keys (NULL included) holding at least 1% of all postmeta rows, with their share.
WITH n AS (SELECT count(*) AS total FROM site_postmeta)
SELECT meta_key, count(*)::BIGINT AS rows, count(*) / any_value(n.total) AS share
FROM site_postmeta, n GROUP BY meta_key HAVING count(*) >= 0.01 * any_value(n.total)
