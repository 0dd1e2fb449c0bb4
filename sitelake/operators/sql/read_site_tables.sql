-- Every postmeta row of every site, unchanged.
SELECT site, meta_id, post_id, meta_key, meta_value FROM site_postmeta
