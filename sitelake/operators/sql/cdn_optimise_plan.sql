-- The settings plan of each site's resolved zone.
WITH zs AS (
    SELECT zone_id, name, position, rulesets_json, home_html,
           CASE WHEN json_valid(settings_json) AND json_type(json_extract(settings_json, '$.result')) = 'ARRAY'
                THEN list_transform(from_json(json_extract(settings_json, '$.result'), '[{"id":"VARCHAR","value":"JSON"}]'),
                                    lambda x: {'id': x.id, 'value': json_extract_string(x.value, '$')}) END AS entries,
           CASE WHEN json_valid(rulesets_json) AND json_type(json_extract(rulesets_json, '$.result')) = 'ARRAY'
                THEN list_filter(from_json(json_extract(rulesets_json, '$.result'), '[{"id":"VARCHAR","phase":"VARCHAR"}]'),
                                 lambda r: r.phase = 'http_request_cache_settings')[1].id END AS ruleset_id
    FROM zone_configs),
desired(setting, want) AS (VALUES ('http3', 'on'), ('0rtt', 'on'), ('early_hints', 'on'),
    ('minify', '{"css":"off","html":"off","js":"off"}'), ('rocket_loader', 'off'), ('always_online', 'on'),
    ('browser_cache_ttl', '0'), ('opportunistic_encryption', 'on'), ('websockets', 'on'), ('tiered_caching', 'on'),
    ('ssl', 'strict'), ('always_use_https', 'on'), ('automatic_https_rewrites', 'on'), ('tls_1_3', 'on'),
    ('min_tls_version', '1.2')),
a AS (SELECT zs.zone_id, d.setting, d.want, list_filter(zs.entries, lambda e: e.id = d.setting)[1].value AS actual
      FROM zs CROSS JOIN desired d),
plan AS (
    SELECT zone_id, setting, actual AS current_value, want AS desired_value,
           CASE WHEN setting = 'minify' THEN NOT coalesce(CASE WHEN json_valid(actual) AND json_type(actual) = 'OBJECT' THEN json_extract_string(actual, '$.css') = 'off' AND json_extract_string(actual, '$.html') = 'off' AND json_extract_string(actual, '$.js') = 'off' END, false) ELSE actual IS DISTINCT FROM want END AS changed
    FROM a
    UNION ALL
    SELECT zone_id, 'cache_ruleset', ruleset_id, CASE WHEN ruleset_id IS NOT NULL THEN 'update' ELSE 'create' END, true
    FROM zs),
homes AS (
    SELECT site, max(option_value) AS home FROM site_options WHERE option_name = 'home' GROUP BY site),
dom AS (
    SELECT site, home,
           CASE WHEN regexp_matches(home, '^[A-Za-z][A-Za-z0-9+.-]*://[A-Za-z0-9._~-]+(:[0-9]*)?([/?#]|$)')
                     AND NOT contains(home, ' ')
                THEN regexp_extract(home, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]*)', 1) END AS host
    FROM homes),
d AS (SELECT site, host, regexp_replace(lower(host), '^www\.', '') AS domain FROM dom),
resolved AS (
    SELECT d.site, d.domain, d.host,
           coalesce((SELECT zone_id FROM zone_configs z WHERE z.name = d.domain ORDER BY position, zone_id LIMIT 1),
                    (SELECT zone_id FROM zone_configs z WHERE contains(z.name, d.domain) ORDER BY position, zone_id LIMIT 1)) AS zone_id,
           CASE WHEN EXISTS (SELECT 1 FROM zone_configs z WHERE z.name = d.domain) THEN 'exact'
                WHEN EXISTS (SELECT 1 FROM zone_configs z WHERE contains(z.name, d.domain)) THEN 'partial' END AS match
    FROM d)
SELECT r.site, p.zone_id, p.setting, p.current_value, p.desired_value, p.changed
FROM resolved r JOIN plan p ON p.zone_id = r.zone_id
