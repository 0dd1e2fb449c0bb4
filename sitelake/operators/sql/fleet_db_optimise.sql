-- A fleet cleanup run: registry site entries with status, the four cleanup counts of live sites and errors.
WITH docs AS (SELECT doc_id, json FROM fleet_registry WHERE json_valid(json)),
srv AS (
    SELECT doc_id, 'user' AS scope, k AS name, json_extract(json, '$.mcpServers."' || k || '"') AS s
    FROM docs, unnest(json_keys(json_extract(json, '$.mcpServers'))) t(k)
    UNION ALL
    SELECT doc_id, 'project:' || pk, k, json_extract(json, '$.projects."' || pk || '".mcpServers."' || k || '"')
    FROM (SELECT doc_id, json, pk FROM docs, unnest(json_keys(json_extract(json, '$.projects'))) t(pk)),
         unnest(json_keys(json_extract(json, '$.projects."' || pk || '".mcpServers'))) t2(k)),
parts AS (
    SELECT doc_id, scope, name, json_extract_string(s, '$.type') AS type, json_extract_string(s, '$.command') AS command,
           coalesce(from_json(json_extract(s, '$.args'), '["VARCHAR"]'), []::VARCHAR[]) AS args,
           json_extract_string(s, '$.env.WP_API_URL') AS api_url
    FROM srv WHERE starts_with(name, 'wordpress-')),
flat AS (
    SELECT doc_id, name, scope,
           CASE WHEN command = 'npx' AND len(list_filter(args, lambda a: contains(a, 'mcp-wordpress-remote'))) > 0 THEN 'http-proxy'
                WHEN command = 'wp' THEN 'stdio-local' WHEN type IS NOT NULL THEN type ELSE 'unknown' END AS transport,
           args, api_url
    FROM parts),
entries AS (
    SELECT doc_id, name, scope, transport,
           CASE WHEN transport = 'stdio-local' THEN coalesce(substr(list_filter(args, lambda a: starts_with(a, '--path='))[1], 8), '') ELSE '' END AS path,
           CASE WHEN transport = 'stdio-local' THEN coalesce(substr(list_filter(args, lambda a: starts_with(a, '--url='))[1], 7), '')
                WHEN transport = 'http-proxy' THEN coalesce(api_url, '') ELSE '' END AS url
    FROM flat),
st AS (
    SELECT *, regexp_replace(name, '^wordpress-', '') AS site,
           CASE WHEN transport = 'http-proxy' THEN 'skipped' WHEN transport <> 'stdio-local' THEN 'skipped'
                WHEN path = '' THEN 'skipped' ELSE 'success' END AS status,
           CASE WHEN transport = 'http-proxy' THEN ['remote site — not implemented in v1']
                WHEN transport <> 'stdio-local' THEN ['unknown transport: ' || transport]
                WHEN path = '' THEN ['path not found: ' || path] ELSE []::VARCHAR[] END AS errors
    FROM entries),
counts AS (
WITH sites AS (
    SELECT site FROM site_options UNION SELECT site FROM site_postmeta UNION SELECT site FROM site_posts
), t AS (
    SELECT site, count(*) AS n FROM site_options
    WHERE option_name ILIKE '_transient_timeout_%' AND (CASE WHEN option_value IS NULL THEN NULL ELSE coalesce(TRY_CAST(regexp_extract(option_value, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1) AS DOUBLE), 0) END) < 1706659200 GROUP BY site
), o AS (
    SELECT m.site, count(*) AS n FROM site_postmeta m
    WHERE NOT EXISTS (SELECT 1 FROM site_posts p WHERE p.site = m.site AND p.ID = m.post_id) GROUP BY m.site
), d AS (
    SELECT site, count(*) AS n FROM site_posts
    WHERE lower(post_status) = 'auto-draft' AND post_date < TIMESTAMP '2024-01-24 00:00:00' GROUP BY site
), l AS (
    SELECT site, count(*) AS n FROM site_postmeta
    WHERE lower(meta_key) = '_edit_lock' AND (CASE WHEN meta_value IS NULL THEN NULL ELSE coalesce(TRY_CAST(regexp_extract(meta_value, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1) AS DOUBLE), 0) END) < 1706054400 GROUP BY site
)
    SELECT s.site, coalesce(t.n, 0)::BIGINT AS transients_expired, coalesce(o.n, 0)::BIGINT AS orphaned_postmeta,
       coalesce(d.n, 0)::BIGINT AS auto_drafts, coalesce(l.n, 0)::BIGINT AS edit_locks
    FROM sites s LEFT JOIN t USING (site) LEFT JOIN o USING (site) LEFT JOIN d USING (site) LEFT JOIN l USING (site))
SELECT doc_id, name, scope, transport, path, url, status,
       CASE WHEN status <> 'skipped' THEN coalesce(c.transients_expired, 0) END::BIGINT AS transients_expired,
       CASE WHEN status <> 'skipped' THEN coalesce(c.orphaned_postmeta, 0) END::BIGINT AS orphaned_postmeta,
       CASE WHEN status <> 'skipped' THEN coalesce(c.auto_drafts, 0) END::BIGINT AS auto_drafts,
       CASE WHEN status <> 'skipped' THEN coalesce(c.edit_locks, 0) END::BIGINT AS edit_locks,
       status = 'success' AS db_optimised, errors
FROM st LEFT JOIN counts c USING (site)
