-- Per zone: FAIL and WARN counts of the settings audit and the verdict.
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
    SELECT zone_id, 'cache_ruleset', ruleset_id, CASE WHEN ruleset_id IS NOT NULL THEN 'OK' ELSE 'WARN' END FROM zs)
SELECT zone_id, count(*) FILTER (WHERE result = 'FAIL')::BIGINT AS issues, count(*) FILTER (WHERE result = 'WARN')::BIGINT AS warnings,
       CASE WHEN count(*) FILTER (WHERE result = 'FAIL') > 0 THEN 'FAIL'
            WHEN count(*) FILTER (WHERE result = 'WARN') = 0 THEN 'PASS' ELSE 'PASS_WITH_WARNINGS' END AS verdict
FROM audit GROUP BY zone_id
