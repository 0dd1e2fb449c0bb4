-- Postmeta rows whose key is one of the five bloating plugin keys, ignoring case.
SELECT site, meta_id, post_id, meta_key, meta_value FROM site_postmeta
WHERE lower(meta_key) IN ('_jetpack_related_posts_cache', '_last_editor_used_jetpack', '_wpas_done_all',
                          'dmc_show_full_article', '_dmc_show_full_article')
