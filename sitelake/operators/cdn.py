"""CDN zones and request logs: settings audits and plans, zone lookup, cache rules and probes.

Policies are small Python lists turned into array literals and exploded
per zone, so an audit is a generator over the zones table rather than a
join with a policy table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitelake.functions.exprs import is_true, strip_ws, url_path, utc_date

SETTINGS = T.StructType([T.StructField("result", T.ArrayType(T.StructType([
    T.StructField("id", T.StringType()), T.StructField("value", T.StringType())])))])
RULESETS = T.StructType([T.StructField("result", T.ArrayType(T.StructType([
    T.StructField("id", T.StringType()), T.StructField("phase", T.StringType()),
    T.StructField("rules", T.ArrayType(T.StructType([
        T.StructField("action", T.StringType()), T.StructField("description", T.StringType())])))])))])
MINIFY = T.StructType([T.StructField(k, T.StringType()) for k in ("css", "html", "js")])

#: Ruleset phase holding the zone's cache rules.
CACHE_PHASE = "http_request_cache_settings"

#: Settings audit: (setting, required value, result when it differs). Minify needs css, html and js off.
AUDIT_POLICY = (
    ("minify", "off", "FAIL"),
    ("rocket_loader", "off", "FAIL"),
    ("browser_cache_ttl", "0", "FAIL"),
    ("ssl", "strict", "FAIL"),
    ("always_use_https", "on", "FAIL"),
    ("http3", "on", "FAIL"),
    ("early_hints", "on", "FAIL"),
    ("always_online", "on", "FAIL"),
    ("websockets", "on", "FAIL"),
    ("opportunistic_encryption", "on", "FAIL"),
    ("tiered_caching", "on", "FAIL"),
    ("tls_1_3", "on", "FAIL"),
    ("min_tls_version", "1.2", "FAIL"),
    ("automatic_https_rewrites", "on", "FAIL"),
    ("0rtt", "on", "WARN"),
)
#: Desired settings written by an optimisation run, in the order it applies them.
DESIRED_SETTINGS = (
    ("http3", "on"),
    ("0rtt", "on"),
    ("early_hints", "on"),
    ("minify", '{"css":"off","html":"off","js":"off"}'),
    ("rocket_loader", "off"),
    ("always_online", "on"),
    ("browser_cache_ttl", "0"),
    ("opportunistic_encryption", "on"),
    ("websockets", "on"),
    ("tiered_caching", "on"),
    ("ssl", "strict"),
    ("always_use_https", "on"),
    ("automatic_https_rewrites", "on"),
    ("tls_1_3", "on"),
    ("min_tls_version", "1.2"),
)


def _setting_value(settings: Column, setting: Column) -> Column:
    """Current value text of ``setting`` (first entry with that id), NULL if absent."""
    hit = F.filter(settings, lambda e: e["id"] == setting)
    return F.get(hit, 0)["value"]


def _minify_off(value: Column) -> Column:
    m = F.from_json(value, MINIFY)
    return is_true((m["css"] == "off") & (m["html"] == "off") & (m["js"] == "off"))


def _cache_ruleset_id(rulesets_json: Column) -> Column:
    rs = F.from_json(rulesets_json, RULESETS)["result"]
    hit = F.filter(rs, lambda r: r["phase"] == CACHE_PHASE)
    return F.get(hit, 0)["id"]


def _with_settings(zones: DataFrame) -> DataFrame:
    return zones.withColumn("_settings", F.from_json("settings_json", SETTINGS)["result"])


def audit_settings(zones: DataFrame) -> DataFrame:
    """Each zone against the sixteen checks: OK, FAIL (or WARN for the two advisory ones)."""
    policy = F.array(*[F.struct(F.lit(s).alias("check"), F.lit(v).alias("want"), F.lit(r).alias("bad"))
                       for s, v, r in AUDIT_POLICY])
    checks = _with_settings(zones).select("zone_id", "_settings", "rulesets_json", F.explode(policy).alias("p"))
    actual = _setting_value(F.col("_settings"), F.col("p.check"))
    ok = F.when(F.col("p.check") == "minify", _minify_off(actual)).otherwise(is_true(actual == F.col("p.want")))
    settings_rows = checks.select("zone_id", F.col("p.check").alias("check"), actual.alias("actual"),
                                  F.when(ok, "OK").otherwise(F.col("p.bad")).alias("result"))
    ruleset = zones.select("zone_id", F.lit("cache_ruleset").alias("check"),
                           _cache_ruleset_id(F.col("rulesets_json")).alias("actual"))
    ruleset = ruleset.withColumn("result", F.when(F.col("actual").isNotNull(), "OK").otherwise("WARN"))
    return settings_rows.unionByName(ruleset)


def audit_verdicts(audit: DataFrame) -> DataFrame:
    """Per zone: FAIL and WARN counts and the verdict FAIL, PASS or PASS_WITH_WARNINGS."""
    agg = audit.groupBy("zone_id").agg(F.count_if(F.col("result") == "FAIL").cast("bigint").alias("issues"),
                                       F.count_if(F.col("result") == "WARN").cast("bigint").alias("warnings"))
    verdict = (F.when(F.col("issues") > 0, "FAIL").when(F.col("warnings") == 0, "PASS")
               .otherwise("PASS_WITH_WARNINGS"))
    return agg.withColumn("verdict", verdict)


def plan_settings(zones: DataFrame) -> DataFrame:
    """The fifteen desired settings per zone with the current value and whether each changes,
    plus the cache ruleset action ('update' if present, else 'create')."""
    desired = F.array(*[F.struct(F.lit(s).alias("setting"), F.lit(v).alias("want")) for s, v in DESIRED_SETTINGS])
    rows = _with_settings(zones).select("zone_id", "_settings", F.explode(desired).alias("d"))
    current = _setting_value(F.col("_settings"), F.col("d.setting"))
    changed = F.when(F.col("d.setting") == "minify", ~_minify_off(current)).otherwise(
        ~current.eqNullSafe(F.col("d.want")))
    settings_rows = rows.select("zone_id", F.col("d.setting").alias("setting"), current.alias("current_value"),
                                F.col("d.want").alias("desired_value"), changed.alias("changed"))
    rid = _cache_ruleset_id(F.col("rulesets_json"))
    ruleset = zones.select("zone_id", F.lit("cache_ruleset").alias("setting"), rid.alias("current_value"),
                           F.when(rid.isNotNull(), "update").otherwise("create").alias("desired_value"),
                           F.lit(True).alias("changed"))
    return settings_rows.unionByName(ruleset)


# --- zone lookup ------------------------------------------------------------------------


def site_domains(homes: DataFrame) -> DataFrame:
    """Per site: its home URL's host, lower-cased, without one leading ``www.``."""
    return homes.select("site", F.regexp_replace(F.lower("home_host"), r"^www\.", "").alias("domain"))


def resolve_zones(domains: DataFrame, zones: DataFrame) -> DataFrame:
    """Each site's zone: the zone named exactly as its domain, else the first listed zone whose name
    contains the domain, else NULL.

    The containment test is an equi-join too: every zone name is cut into
    its substrings of each length that some unmatched domain has, so no
    pair of domain and zone is compared unless they share that substring. Of
    the zones with a substring only the first is kept, so that a short domain
    of many sites meets one zone.
    """
    z = zones.select("zone_id", F.col("name").alias("zone_name"), "position")
    exact = (domains.join(z, domains["domain"] == z["zone_name"], "inner")
             .groupBy("site").agg(F.min_by(F.struct("zone_id", "zone_name"), "position").alias("_z")))
    rest = domains.filter(F.col("domain").isNotNull()).join(exact.select("site"), "site", "left_anti")
    lengths = sorted({r[0] for r in rest.select(F.length("domain")).distinct().collect() if r[0]})
    parts = [exact.select("site", "_z", F.lit("exact").alias("match"))]
    if lengths:
        grams = (z.select("zone_id", "zone_name", "position", F.explode(F.array(*map(F.lit, lengths))).alias("len"))
                 .filter(F.col("len") <= F.length("zone_name"))
                 .select("zone_id", "zone_name", "position", "len",
                         F.explode(F.sequence(F.lit(1), F.length("zone_name") - F.col("len") + 1)).alias("at"))
                 .select("zone_id", "zone_name", "position",
                         F.expr("substring(zone_name, at, len)").alias("domain")))
        first = grams.groupBy("domain").agg(F.min(F.struct("position", "zone_id", "zone_name")).alias("_first"))
        partial = (rest.join(first, "domain", "inner").groupBy("site").agg(F.min("_first").alias("_first"))
                   .select("site", F.struct("_first.zone_id", "_first.zone_name").alias("_z")))
        parts.append(partial.select("site", "_z", F.lit("partial").alias("match")))
    found = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return (domains.join(found, "site", "left")
            .select("site", "domain", F.col("_z.zone_id").alias("zone_id"), F.col("_z.zone_name").alias("zone_name"),
                    "match"))


# --- request log -----------------------------------------------------------------------------

#: Cache statuses the CDN reports in its cache-status response header.
CACHE_STATUSES = ("HIT", "MISS", "DYNAMIC", "BYPASS", "EXPIRED", "STALE", "REVALIDATED")
CACHE_STATUS_HEADER = "cf-cache-status"


def cache_status_line(headers: Column) -> Column:
    """The first response header line named ``cf-cache-status`` in any case, NULL if none."""
    lines = F.split(headers, "\r\n|\r|\n")
    named = F.filter(lines, lambda l: l.contains(":")
                     & (F.lower(strip_ws(F.substring_index(l, ":", 1))) == CACHE_STATUS_HEADER))
    return F.get(named, 0)


def cache_status(headers: Column) -> Column:
    """The cache status header's value, trimmed and upper-cased, if it is a known status; else NULL."""
    line = cache_status_line(headers)
    value = F.upper(strip_ws(F.regexp_extract(line, "^[^:]*:(.*)$", 1)))
    return F.when(value.isin(list(CACHE_STATUSES)), value)


def probe_status(headers: Column) -> Column:
    """The first known status word on the cache status header line, ignoring case; NULL if none."""
    line = cache_status_line(headers)
    found = F.regexp_extract(F.upper(F.regexp_extract(line, "^[^:]*:(.*)$", 1)), "(" + "|".join(CACHE_STATUSES) + ")", 1)
    return F.nullif(found, F.lit(""))


def distinct_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """One row per request_id, keeping only ``columns``.

    Repeated deliveries are exact copies, so a distinct over the kept
    columns removes them with a hash aggregate.
    """
    cols = list(dict.fromkeys(("request_id",) + columns))
    return requests.select(*cols).distinct()


#: Cache rules, in the order the CDN lists them; when several match, the last decides.
#: (number, path parts, cookie parts, extensions, cache, edge TTL, browser TTL)
CACHE_RULES = (
    (1, ("/wp-content/uploads/", "/wp-content/themes/", "/wp-includes/"), (), (), True, 2592000, 604800),
    (2, ("/cart", "/checkout", "/my-account"), ("woocommerce_cart_hash", "woocommerce_items_in_cart"), (),
     False, None, None),
    (3, (), (), ("css", "js", "woff2", "woff", "ttf"), True, 2592000, 604800),
    (4, (), (), ("jpg", "jpeg", "png", "gif", "webp", "avif", "svg", "ico"), True, 2592000, 2592000),
)
RULE_COLUMNS = ("matched_rules", "rule", "cache", "edge_ttl", "browser_ttl")


def extension(path: Column) -> Column:
    """Lower-cased text after the last '.' of the path's last segment; NULL without a '.'."""
    seg = F.substring_index(path, "/", -1)
    return F.when(seg.contains("."), F.lower(F.substring_index(seg, ".", -1)))


def with_cache_rules(df: DataFrame, url: str = "url", cookie: str = "cookie", rules=CACHE_RULES) -> DataFrame:
    """``df`` plus the cache rules' verdict: matched_rules (ascending), the deciding (last) rule,
    its cache decision and TTLs; no match gives NULLs and an empty list.

    The URL is parsed once, in its own projection, and every rule reads
    the parsed path.
    """
    parsed = df.withColumn("_path", url_path(F.col(url)))
    parsed = parsed.withColumn("_ext", extension(F.col("_path")))
    path, ext, ck = F.col("_path"), F.col("_ext"), F.col(cookie)
    flags = []
    for number, parts, cookies, exts, *_ in rules:
        cond = F.lit(False)
        for p in parts:
            cond = cond | is_true(path.contains(p))
        for c in cookies:
            cond = cond | is_true(ck.contains(c))
        if exts:
            cond = cond | is_true(ext.isin(list(exts)))
        flags.append(F.when(cond, F.lit(number)))
    matched = parsed.withColumn("matched_rules", F.filter(F.array(*flags), lambda x: x.isNotNull()).cast("array<int>"))
    matched = matched.withColumn("rule", F.array_max("matched_rules").cast("int"))

    def pick(i: int, dtype: str) -> Column:
        expr = F.lit(None).cast(dtype)
        for r in rules:
            expr = F.when(F.col("rule") == r[0], F.lit(r[i]).cast(dtype)).otherwise(expr)
        return expr

    return matched.select(*df.columns, "matched_rules", "rule", pick(4, "boolean").alias("cache"),
                          pick(5, "int").alias("edge_ttl"), pick(6, "int").alias("browser_ttl"))


def classify_requests(requests: DataFrame, rules=CACHE_RULES) -> DataFrame:
    """The cache rules applied to each distinct request.

    Rows are classified where they are read and only the small verdict
    columns are shuffled to drop repeated deliveries (exact copies get the
    same verdict).
    """
    ruled = with_cache_rules(requests.select("request_id", "url", "cookie"), rules=rules)
    return ruled.select("request_id", *RULE_COLUMNS).distinct()


def cached_private_pages(requests: DataFrame) -> DataFrame:
    """Per zone: requests the cache rules never cache (rule 2 decides) that were still served as HIT.

    The rule and the cache status are evaluated per row before anything is
    shuffled; only the few matching requests are deduplicated.
    """
    ruled = with_cache_rules(requests.select("request_id", "zone", "ts", "url", "cookie", "visitor", "headers"))
    hits = (ruled.filter(is_true((F.col("rule") == 2) & (cache_status(F.col("headers")) == "HIT")))
            .select("request_id", "zone", "ts", "visitor").distinct())
    return hits.groupBy("zone").agg(F.count(F.lit(1)).cast("bigint").alias("requests"),
                                    F.count_distinct("visitor").cast("bigint").alias("visitors"),
                                    F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def cache_rule_hit_rates(requests: DataFrame) -> DataFrame:
    """Per zone and deciding rule (NULL for none): requests, those with a cache status, hits and hit ratio.

    Each row is reduced to (request, zone, rule, status) where it is read;
    only those small rows are deduplicated and counted.
    """
    traffic = requests.filter(F.col("probe").isNull()).select("request_id", "zone", "url", "cookie", "headers")
    rows = (with_cache_rules(traffic).select("request_id", "zone", "rule", cache_status(F.col("headers")).alias("s"))
            .distinct())
    agg = rows.groupBy("zone", "rule").agg(F.count(F.lit(1)).cast("bigint").alias("requests"),
                                           F.count("s").cast("bigint").alias("with_status"),
                                           F.count_if(F.col("s") == "HIT").cast("bigint").alias("hits"))
    return agg.withColumn("hit_ratio", F.when(F.col("with_status") > 0,
                                              F.col("hits").cast("double") / F.col("with_status")))


def cache_probe_verdicts(requests: DataFrame) -> DataFrame:
    """Per probed zone: statuses of the first two page and asset probes, their verdicts and an issue flag."""
    probes = distinct_requests(requests, "zone", "ts", "headers", "probe").filter(F.col("probe").isNotNull())
    w = Window.partitionBy("zone", "probe").orderBy("ts", "request_id")
    firsts = probes.withColumn("n", F.row_number().over(w)).filter(F.col("n") <= 2)
    s = probe_status(F.col("headers"))

    def pick(kind: str, n: int) -> Column:
        return F.max(F.when((F.col("probe") == kind) & (F.col("n") == n), s))

    per_zone = firsts.groupBy("zone").agg(
        pick("page", 1).alias("page_s1"), pick("page", 2).alias("page_s2"),
        pick("asset", 1).alias("asset_s1"), pick("asset", 2).alias("asset_s2"),
        F.max((F.col("probe") == "asset").cast("int")).alias("_assets"))

    def arrow(a: str, b: str) -> Column:
        return F.concat(F.coalesce(F.col(a), F.lit("")), F.lit(" -> "), F.coalesce(F.col(b), F.lit("")))

    p1, p2, a1, a2 = (F.col(c) for c in ("page_s1", "page_s2", "asset_s1", "asset_s2"))

    def verdict(text, issue: bool) -> Column:
        text = F.lit(text) if isinstance(text, str) else text
        return F.struct(text.alias("v"), F.lit(issue).alias("i"))

    page = (F.when(is_true((p1 == "DYNAMIC") | (p2 == "DYNAMIC")), verdict("DYNAMIC", False))
            .when(is_true(p2 == "HIT"), verdict("CACHED", False))
            .when(is_true((p1 == "MISS") & (p2 == "MISS")), verdict("NOT CACHING", True))
            .when(p1.isNull() & p2.isNull(), verdict("UNKNOWN", True))
            .otherwise(verdict(arrow("page_s1", "page_s2"), False)))
    asset = (F.when(F.coalesce(F.col("_assets"), F.lit(0)) == 0, verdict("untested", False))
             .when(a1.isNull() & a2.isNull(), verdict("UNKNOWN", True))
             .when(is_true(a2 == "HIT"), verdict("WORKING", False))
             .when(is_true(a2 == "BYPASS"), verdict("BYPASSED", True))
             .otherwise(verdict(arrow("asset_s1", "asset_s2"), True)))
    out = per_zone.withColumn("_p", page).withColumn("_a", asset)
    return out.select("zone", "page_s1", "page_s2", F.col("_p.v").alias("page_verdict"), "asset_s1", "asset_s2",
                      F.col("_a.v").alias("asset_verdict"), (F.col("_p.i") | F.col("_a.i")).alias("probe_issue"))


# --- home pages ---------------------------------------------------------------------------------

#: First stylesheet link, then first script or image source, on one line of a page.
STYLESHEET_HREF = r'href="([^"\n]+\.css[^"\n]*)"'
SCRIPT_OR_IMAGE_SRC = r'src="([^"\n]+\.(js|png|jpg|jpeg|webp)[^"\n]*)"'


def absolute_url(x: Column, host: Column) -> Column:
    """An asset reference made absolute against ``https://<host>/``."""
    return (F.when(x.startswith("http"), x).when(x.startswith("//"), F.concat(F.lit("https:"), x))
            .when(x.startswith("/"), F.concat(F.lit("https://"), host, x))
            .otherwise(F.concat(F.lit("https://"), host, F.lit("/"), x)))


def first_static_asset(zones: DataFrame) -> DataFrame:
    """Per zone with a fetched home page: its first stylesheet, else script or image, URL made absolute."""
    html = F.col("home_html")
    found = F.coalesce(F.nullif(F.regexp_extract(html, STYLESHEET_HREF, 1), F.lit("")),
                       F.nullif(F.regexp_extract(html, SCRIPT_OR_IMAGE_SRC, 1), F.lit("")))
    return zones.filter(html.isNotNull()).select("zone_id", "name", absolute_url(found, F.col("name")).alias("asset_url"))


def zone_requests_by_day(requests: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per zone and UTC day of traffic (probes left out): distinct requests and approximate distinct visitors.

    Visitors are counted with a mergeable HLL sketch (relative error about
    0.8% at ``lg_k`` 14, exact for small counts) built map-side; repeated
    deliveries do not change a distinct count, so the sketch reads raw
    rows. Requests are counted exactly over distinct (zone, day, id) keys.
    """
    traffic = requests.filter(F.col("probe").isNull()).select("request_id", "zone", utc_date("ts").alias("day"),
                                                              "visitor")
    visitors = traffic.groupBy("zone", "day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("visitor", lg_k)).cast("bigint").alias("visitors"))
    reqs = (traffic.select("zone", "day", "request_id").distinct().groupBy("zone", "day")
            .agg(F.count(F.lit(1)).cast("bigint").alias("requests")))
    return visitors.join(reqs, ["zone", "day"])
