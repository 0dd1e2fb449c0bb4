-- Revisions beyond the 3 newest, then beyond the newest one, of each parent, with their meta rows.
WITH r AS (
    SELECT site, ID, post_parent, post_date,
           row_number() OVER (PARTITION BY site, post_parent ORDER BY post_date DESC NULLS LAST, ID DESC)::INT AS rank
    FROM (SELECT DISTINCT site, ID, post_parent, post_date FROM site_posts WHERE lower(post_type) = 'revision' AND post_parent <> 0)),
m AS (SELECT site, post_id, count(*) AS n FROM site_postmeta GROUP BY ALL)
SELECT keep, r.site, r.ID, r.post_parent, r.post_date, r.rank, coalesce(m.n, 0) AS meta_rows
FROM r CROSS JOIN (VALUES (3), (1)) AS k(keep) LEFT JOIN m ON m.site = r.site AND m.post_id = r.ID
WHERE r.rank > keep
