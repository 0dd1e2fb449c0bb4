-- Auto-drafts dated before 2024-01-24 00:00:00 (seven days before 2024-01-31).
SELECT site, ID, post_status, post_date, post_title FROM site_posts
WHERE lower(post_status) = 'auto-draft' AND post_date < TIMESTAMP '2024-01-24 00:00:00'
