-- Plugin switches of the pull, staging and cleanup profiles over production plugins.
WITH p AS (SELECT * FROM site_components WHERE env = 'production' AND kind = 'plugin'),
lists(profile, action, plugin) AS (VALUES
    ('pull', 'deactivate', 'worker'), ('pull', 'deactivate', 'wp-rocket'), ('pull', 'deactivate', 'passwords-evolved'),
    ('pull', 'activate', 'query-monitor'), ('pull', 'activate', 'acf-theme-code-pro'),
    ('staging', 'deactivate', 'query-monitor'), ('staging', 'deactivate', 'acf-theme-code-pro'),
    ('staging', 'deactivate', 'wp-seopress'), ('staging', 'delete', 'query-monitor'),
    ('staging', 'delete', 'acf-theme-code-pro'), ('staging', 'delete', 'wp-seopress'),
    ('cleanup', 'deactivate', 'jetpack'), ('cleanup', 'deactivate', 'google-listings-and-ads'),
    ('cleanup', 'deactivate', 'woocommerce-services'), ('cleanup', 'deactivate', 'official-mailerlite-sign-up-forms'),
    ('cleanup', 'deactivate', 'woo-mailerlite'), ('cleanup', 'deactivate', 'gravitysmtp'),
    ('cleanup', 'deactivate', 'wp-seopress'), ('cleanup', 'deactivate', 'wp-seopress-pro'),
    ('cleanup', 'deactivate', 'akismet'), ('cleanup', 'deactivate', 'instagram-feed'),
    ('cleanup', 'deactivate', 'feeds-for-youtube'), ('cleanup', 'deactivate', 'acf-theme-code-pro'),
    ('cleanup', 'activate', 'query-monitor'))
SELECT DISTINCT l.profile, p.site, p.name AS plugin, l.action, p.status AS status_before,
       CASE l.action WHEN 'deactivate' THEN 'inactive' WHEN 'activate' THEN 'active' END AS status_after
FROM lists l JOIN p ON p.name = l.plugin
WHERE (l.action = 'deactivate' AND p.status = 'active') OR (l.action = 'activate' AND p.status = 'inactive')
   OR l.action = 'delete'
