-- Per site with a home: resolved zone, audit verdict, probe verdicts of its home host and first static asset.
WITH zs AS (
    SELECT zone_id, name, position, rulesets_json, home_html,
           CASE WHEN json_valid(settings_json) AND json_type(json_extract(settings_json, '$.result')) = 'ARRAY'
                THEN list_transform(from_json(json_extract(settings_json, '$.result'), '[{"id":"VARCHAR","value":"JSON"}]'),
                                    lambda x: {'id': x.id, 'value': json_extract_string(x.value, '$')}) END AS entries,
           CASE WHEN json_valid(rulesets_json) AND json_type(json_extract(rulesets_json, '$.result')) = 'ARRAY'
                THEN list_filter(from_json(json_extract(rulesets_json, '$.result'), '[{"id":"VARCHAR","phase":"VARCHAR"}]'),
                                 lambda r: r.phase = 'http_request_cache_settings')[1].id END AS ruleset_id
    FROM zone_configs),
policy(chk, want, bad) AS (VALUES ('minify', 'off', 'FAIL'), ('rocket_loader', 'off', 'FAIL'), ('browser_cache_ttl', '0', 'FAIL'),
    ('ssl', 'strict', 'FAIL'), ('always_use_https', 'on', 'FAIL'), ('http3', 'on', 'FAIL'), ('early_hints', 'on', 'FAIL'),
    ('always_online', 'on', 'FAIL'), ('websockets', 'on', 'FAIL'), ('opportunistic_encryption', 'on', 'FAIL'),
    ('tiered_caching', 'on', 'FAIL'), ('tls_1_3', 'on', 'FAIL'), ('min_tls_version', '1.2', 'FAIL'),
    ('automatic_https_rewrites', 'on', 'FAIL'), ('0rtt', 'on', 'WARN')),
a AS (SELECT zs.zone_id, p.chk, p.want, p.bad, list_filter(zs.entries, lambda e: e.id = p.chk)[1].value AS actual
      FROM zs CROSS JOIN policy p),
audit AS (
    SELECT zone_id, chk AS "check", actual,
           CASE WHEN (CASE WHEN chk = 'minify' THEN coalesce(CASE WHEN json_valid(actual) AND json_type(actual) = 'OBJECT' THEN json_extract_string(actual, '$.css') = 'off' AND json_extract_string(actual, '$.html') = 'off' AND json_extract_string(actual, '$.js') = 'off' END, false) ELSE coalesce(actual = want, false) END) THEN 'OK' ELSE bad END AS result
    FROM a
    UNION ALL
    SELECT zone_id, 'cache_ruleset', ruleset_id, CASE WHEN ruleset_id IS NOT NULL THEN 'OK' ELSE 'WARN' END FROM zs),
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
    FROM d),
probe_rows AS (
    SELECT zone, probe, ts, request_id,
           nullif(regexp_extract(upper(substr(l, strpos(l, ':') + 1)), '(HIT|MISS|DYNAMIC|BYPASS|EXPIRED|STALE|REVALIDATED)', 1), '') AS s
    FROM (SELECT DISTINCT request_id, zone, ts, headers, probe,
                 list_filter(string_split_regex(headers, '\r\n|\r|\n'), lambda l: contains(l, ':') AND lower(regexp_replace(split_part(l, ':', 1), '^\s+|\s+$', '', 'g')) = 'cf-cache-status')[1] AS l
          FROM edge_requests WHERE probe IS NOT NULL)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY zone, probe ORDER BY ts, request_id) AS n FROM probe_rows),
pz AS (
    SELECT zone, max(CASE WHEN probe = 'page' AND n = 1 THEN s END) AS page_s1, max(CASE WHEN probe = 'page' AND n = 2 THEN s END) AS page_s2,
           max(CASE WHEN probe = 'asset' AND n = 1 THEN s END) AS asset_s1, max(CASE WHEN probe = 'asset' AND n = 2 THEN s END) AS asset_s2,
           bool_or(probe = 'asset') AS has_asset
    FROM ranked WHERE n <= 2 GROUP BY zone),
pv AS (
    SELECT zone, page_s1, page_s2, asset_s1, asset_s2,
           CASE WHEN page_s1 = 'DYNAMIC' OR page_s2 = 'DYNAMIC' THEN 'DYNAMIC' WHEN page_s2 = 'HIT' THEN 'CACHED'
                WHEN page_s1 = 'MISS' AND page_s2 = 'MISS' THEN 'NOT CACHING' WHEN page_s1 IS NULL AND page_s2 IS NULL THEN 'UNKNOWN'
                ELSE coalesce(page_s1, '') || ' -> ' || coalesce(page_s2, '') END AS page_verdict,
           CASE WHEN NOT has_asset THEN 'untested' WHEN asset_s1 IS NULL AND asset_s2 IS NULL THEN 'UNKNOWN'
                WHEN asset_s2 = 'HIT' THEN 'WORKING' WHEN asset_s2 = 'BYPASS' THEN 'BYPASSED'
                ELSE coalesce(asset_s1, '') || ' -> ' || coalesce(asset_s2, '') END AS asset_verdict
    FROM pz),
probes AS (
    SELECT *, (page_verdict IN ('NOT CACHING', 'UNKNOWN'))
              OR (asset_verdict NOT IN ('untested', 'WORKING')) AS probe_issue FROM pv),
assets AS (
    SELECT zone_id, name,
           CASE WHEN x IS NULL THEN NULL WHEN starts_with(x, 'http') THEN x WHEN starts_with(x, '//') THEN 'https:' || x
                WHEN starts_with(x, '/') THEN 'https://' || name || x ELSE 'https://' || name || '/' || x END AS asset_url
    FROM (SELECT zone_id, name, coalesce(nullif(regexp_extract(home_html, 'href="([^"\n]+\.css[^"\n]*)"', 1), ''),
                                         nullif(regexp_extract(home_html, 'src="([^"\n]+\.(js|png|jpg|jpeg|webp)[^"\n]*)"', 1), '')) AS x
          FROM zone_configs WHERE home_html IS NOT NULL)),
v AS (SELECT zone_id, count(*) FILTER (WHERE result = 'FAIL')::BIGINT AS issues, count(*) FILTER (WHERE result = 'WARN')::BIGINT AS warnings,
             CASE WHEN count(*) FILTER (WHERE result = 'FAIL') > 0 THEN 'FAIL'
                  WHEN count(*) FILTER (WHERE result = 'WARN') = 0 THEN 'PASS' ELSE 'PASS_WITH_WARNINGS' END AS verdict
      FROM audit GROUP BY zone_id)
SELECT r.site, r.zone_id,
       CASE WHEN r.zone_id IS NOT NULL THEN v.issues END AS issues, CASE WHEN r.zone_id IS NOT NULL THEN v.warnings END AS warnings,
       CASE WHEN r.zone_id IS NOT NULL THEN v.verdict END AS verdict,
       CASE WHEN r.zone_id IS NOT NULL THEN p.page_verdict END AS page_verdict,
       CASE WHEN r.zone_id IS NOT NULL THEN p.asset_verdict END AS asset_verdict,
       CASE WHEN r.zone_id IS NOT NULL THEN p.probe_issue END AS probe_issue,
       CASE WHEN r.zone_id IS NOT NULL THEN a.asset_url END AS asset_url
FROM resolved r LEFT JOIN v ON v.zone_id = r.zone_id LEFT JOIN probes p ON p.zone = r.host
     LEFT JOIN assets a ON a.zone_id = r.zone_id
