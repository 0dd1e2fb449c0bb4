-- Registry site entries with the fleet skip rules; live entries report production updates pending.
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
                WHEN path = '' THEN 'skipped' ELSE 'dry-run' END AS status,
           CASE WHEN transport = 'http-proxy' THEN ['remote site — not implemented in v1']
                WHEN transport <> 'stdio-local' THEN ['unknown transport: ' || transport]
                WHEN path = '' THEN ['path not found: ' || path] ELSE []::VARCHAR[] END AS errors
    FROM entries),
u AS (SELECT site, count(*) FILTER (WHERE kind = 'plugin' AND "update" = 'available')::BIGINT AS p,
             count(*) FILTER (WHERE kind = 'theme' AND "update" = 'available')::BIGINT AS t,
             coalesce(bool_or(kind = 'core' AND "update" = 'available'), false) AS c
      FROM site_components WHERE env = 'production' GROUP BY site)
SELECT doc_id, name, scope, transport, status,
       CASE WHEN status <> 'skipped' THEN coalesce(u.p, 0) END::BIGINT AS plugin_updates,
       CASE WHEN status <> 'skipped' THEN coalesce(u.t, 0) END::BIGINT AS theme_updates,
       CASE WHEN status <> 'skipped' THEN coalesce(u.c, false) END AS core_update, errors
FROM st LEFT JOIN u USING (site)
