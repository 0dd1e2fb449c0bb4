-- Postmeta rows with no post of the same site and ID; a NULL post_id is an orphan.
SELECT m.site, m.meta_id, m.post_id, m.meta_key, m.meta_value FROM site_postmeta m
WHERE NOT EXISTS (SELECT 1 FROM site_posts p WHERE p.site = m.site AND p.ID = m.post_id)
