-- Figures of the distinct rows that each site's dump holds.
WITH p AS (SELECT site, min(db_prefix) AS prefix FROM site_tables WHERE env = 'production' GROUP BY site),
f AS (
    SELECT site, 'posts' AS suffix, (post_author IS NULL)::INT + (post_date IS NULL)::INT + (post_date_gmt IS NULL)::INT + (ID IS NULL)::INT + (post_parent IS NULL)::INT AS nulls,
           [post_status, post_type, post_title, post_name, post_content, guid] AS texts FROM (SELECT DISTINCT * FROM site_posts)
    UNION ALL SELECT site, 'postmeta', (meta_id IS NULL)::INT + (post_id IS NULL)::INT, [meta_key, meta_value] FROM (SELECT DISTINCT * FROM site_postmeta)
    UNION ALL SELECT site, 'options', (option_id IS NULL)::INT, [option_name, option_value, autoload] FROM (SELECT DISTINCT * FROM site_options)
    UNION ALL SELECT site, 'actionscheduler_actions', (action_id IS NULL)::INT + (claim_id IS NULL)::INT + (scheduled_date_gmt IS NULL)::INT + (last_attempt_gmt IS NULL)::INT,
           [hook, status, args] FROM (SELECT DISTINCT * FROM site_actions))
SELECT f.site, coalesce(prefix, 'wp_') || suffix AS table_name, count(*) AS rows, sum(nulls + len(texts) - list_count(texts))::BIGINT AS null_cells,
       sum(coalesce(strlen(array_to_string(texts, '')), 0))::BIGINT AS text_bytes
FROM f LEFT JOIN p USING (site) GROUP BY ALL
