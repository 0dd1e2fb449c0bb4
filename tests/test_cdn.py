"""CDN audits, plans, zone lookup, cache rules and probe verdicts."""

import itertools
import json

import pytest
from pyspark.sql import functions as F

from sitelake.operators import cdn

STATUSES = [None, "HIT", "MISS", "DYNAMIC", "BYPASS", "EXPIRED", "STALE", "REVALIDATED"]
GOOD = {"minify": {"css": "off", "html": "off", "js": "off"}, "rocket_loader": "off", "browser_cache_ttl": 0,
        "ssl": "strict", "always_use_https": "on", "http3": "on", "early_hints": "on", "always_online": "on",
        "websockets": "on", "opportunistic_encryption": "on", "tiered_caching": "on", "tls_1_3": "on",
        "min_tls_version": "1.2", "automatic_https_rewrites": "on", "0rtt": "on"}
CACHE_RULESET = json.dumps({"result": [{"id": "r1", "phase": "http_request_cache_settings", "rules": []}]})


def zone(spark, zid, settings, rulesets=CACHE_RULESET, html=None):
    doc = None if settings is None else json.dumps({"result": [{"id": k, "value": v} for k, v in settings.items()]})
    return spark.createDataFrame([(zid, f"{zid}.example", 0, None, doc, rulesets, html)],
                                 "zone_id string, name string, position int, fetched_at timestamp, "
                                 "settings_json string, rulesets_json string, home_html string")


def verdicts(spark, z):
    return {r.zone_id: (r.issues, r.warnings, r.verdict) for r in cdn.audit_verdicts(cdn.audit_settings(z)).collect()}


def test_settings_policy(spark):
    assert verdicts(spark, zone(spark, "ok", GOOD)) == {"ok": (0, 0, "PASS")}
    assert verdicts(spark, zone(spark, "t13", {**GOOD, "min_tls_version": "1.3"})) == {"t13": (1, 0, "FAIL")}
    assert verdicts(spark, zone(spark, "rtt", {**GOOD, "0rtt": "off"})) == {"rtt": (0, 1, "PASS_WITH_WARNINGS")}
    assert verdicts(spark, zone(spark, "none", None, "{}")) == {"none": (14, 2, "FAIL")}
    minify = {**GOOD, "minify": {"css": "off", "html": "on", "js": "off"}}
    assert verdicts(spark, zone(spark, "m", minify)) == {"m": (1, 0, "FAIL")}
    actual = {r.check: r.actual for r in cdn.audit_settings(zone(spark, "ok", GOOD)).collect()}
    assert actual["browser_cache_ttl"] == "0" and json.loads(actual["minify"]) == GOOD["minify"]
    assert actual["cache_ruleset"] == "r1"


def test_applying_the_plan_makes_the_audit_pass(spark):
    bad = {"minify": {"css": "on", "html": "on", "js": "off"}, "ssl": "flexible", "0rtt": "off"}
    plan = cdn.plan_settings(zone(spark, "z", bad, "{}")).collect()
    assert len(plan) == 16
    applied = {r.setting: (json.loads(r.desired_value) if r.setting == "minify" else r.desired_value)
               for r in plan if r.setting != "cache_ruleset"}
    ruleset_action = [r.desired_value for r in plan if r.setting == "cache_ruleset"]
    assert ruleset_action == ["create"]
    assert verdicts(spark, zone(spark, "z", applied)) == {"z": (0, 0, "PASS")}
    unchanged = cdn.plan_settings(zone(spark, "g", GOOD)).filter(F.col("setting") != "cache_ruleset")
    assert unchanged.filter(F.col("changed")).count() == 0


def page_rule(s1, s2):
    if "DYNAMIC" in (s1, s2):
        return "DYNAMIC", False
    if s2 == "HIT":
        return "CACHED", False
    if s1 == "MISS" and s2 == "MISS":
        return "NOT CACHING", True
    if s1 is None and s2 is None:
        return "UNKNOWN", True
    return f"{s1 or ''} -> {s2 or ''}", False


def asset_rule(s1, s2):
    if s1 is None and s2 is None:
        return "UNKNOWN", True
    if s2 == "HIT":
        return "WORKING", False
    if s2 == "BYPASS":
        return "BYPASSED", True
    return f"{s1 or ''} -> {s2 or ''}", True


def test_probe_verdicts_for_all_status_pairs(spark):
    rows, expected, rid = [], {}, 0
    header = "content-type: text/html\r\n{}server: edge"
    for i, (a, b) in enumerate(itertools.product(STATUSES, STATUSES)):
        z = f"z{i}"
        for kind, (s1, s2) in (("page", (a, b)), ("asset", (b, a))):
            for n, s in enumerate((s1, s2)):
                rid += 1
                line = "" if s is None else f"Cf-Cache-Status: {s.lower()}\r\n"
                rows.append((rid, z, n, header.format(line), kind))
        pv, pi = page_rule(a, b)
        av, ai = asset_rule(b, a)
        expected[z] = (pv, av, pi or ai)
    df = spark.createDataFrame(rows, "request_id long, zone string, n int, headers string, probe string") \
        .withColumn("ts", F.timestamp_seconds(F.col("n")))
    got = {r.zone: (r.page_verdict, r.asset_verdict, r.probe_issue) for r in cdn.cache_probe_verdicts(df).collect()}
    assert got == expected
    only_page = df.filter(F.col("probe") == "page")
    assert {r.asset_verdict for r in cdn.cache_probe_verdicts(only_page).collect()} == {"untested"}


@pytest.mark.parametrize("url, cookie, rules, rule", [
    ("https://a.example/cartoons", None, [2], 2),
    ("https://a.example/a.css", "woocommerce_cart_hash=1", [2, 3], 3),
    ("https://a.example/wp-content/uploads/a.png", None, [1, 4], 4),
    ("https://a.example/wp-content/uploads/a.pdf", None, [1], 1),
    ("https://a.example/about/", None, [], None),
    ("not a url", "woocommerce_items_in_cart=2", [2], 2),
    ("https://a.example/A.WOFF2?x=.png", None, [3], 3),
])
def test_cache_rules(spark, url, cookie, rules, rule):
    df = spark.createDataFrame([(1, url, cookie)], "request_id long, url string, cookie string")
    r = cdn.classify_requests(df).first()
    assert (r.matched_rules, r.rule) == (rules, rule)
    if rule == 2:
        assert r.cache is False and r.edge_ttl is None
    if rule == 4:
        assert (r.cache, r.edge_ttl, r.browser_ttl) == (True, 2592000, 2592000)


def test_resolve_zones_matches_brute_force(spark):
    zones = [("z1", "shop.harbor.example", 0), ("z2", "harbor.example", 5), ("z3", "big-harbor.example.net", 1),
             ("z4", "other.test", 2), ("z5", "x.example", 3)]
    domains = [("s1", "harbor.example"), ("s2", "example"), ("s3", "nowhere.test"), ("s4", None), ("s5", "x.exampl")]

    def brute(d):
        if d is None:
            return None
        exact = [z for z in zones if z[1] == d]
        if exact:
            return min(exact, key=lambda z: z[2])[0], "exact"
        part = [z for z in zones if d in z[1]]
        return (min(part, key=lambda z: z[2])[0], "partial") if part else None

    zdf = spark.createDataFrame(zones, "zone_id string, name string, position int")
    ddf = spark.createDataFrame(domains, "site string, domain string")
    got = {r.site: (r.zone_id, r.match) if r.zone_id else None for r in cdn.resolve_zones(ddf, zdf).collect()}
    assert got == {s: brute(d) for s, d in domains}


def test_first_static_asset(spark):
    html = ('<link href="x.css" rel=a>\n<script src="//cdn.example/a.js"></script>'
            '\n<a href="/no"><img src="/i/b.png"></a>')
    cases = {"a": html, "b": '<img src="/i/b.png">', "c": "<p>none</p>", "d": '<script src="https://q/z.js">',
             "e": '<link href="\n.css">'}
    rows = [(k, f"{k}.example", 0, None, None, "{}", v) for k, v in cases.items()]
    df = spark.createDataFrame(rows, "zone_id string, name string, position int, fetched_at timestamp, "
                                     "settings_json string, rulesets_json string, home_html string")
    got = {r.zone_id: r.asset_url for r in cdn.first_static_asset(df).collect()}
    assert got == {"a": "https://a.example/x.css", "b": "https://b.example/i/b.png", "c": None,
                   "d": "https://q/z.js", "e": None}
