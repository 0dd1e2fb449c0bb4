-- Options after setting blog_public to '0' on every site, inserting it (autoload yes, next id) where absent.
SELECT site, option_id, option_name, CASE WHEN option_name = 'blog_public' THEN '0' ELSE option_value END AS option_value, autoload
FROM site_options
UNION ALL
SELECT site, max(option_id) + 1, 'blog_public', '0', 'yes' FROM site_options
GROUP BY site HAVING count(*) FILTER (WHERE option_name = 'blog_public') = 0
