"""Approximate reports against exact brute force, and the Spark-side URL rewrite."""

import os

from pyspark.sql import functions as F

from sitelake.functions.exprs import utc_date
from sitelake.operators import cdn, content, files
from sitelake.sources.tables import read_table


def test_zone_visitors_are_exact_for_small_counts_and_close_otherwise(spark, data_dir):
    for scale in ("odd", "sf0.1"):
        reqs = read_table(spark, os.path.join(data_dir, scale), "edge_requests")
        got = cdn.zone_requests_by_day(reqs)
        exact = (reqs.filter(F.col("probe").isNull()).groupBy("zone", utc_date("ts").alias("day"))
                 .agg(F.count_distinct("visitor").alias("v"), F.count_distinct("request_id").alias("r")))
        for r in got.join(exact, ["zone", "day"], "full").collect():
            assert r.requests == r.r
            assert r.visitors == r.v if r.v <= 100 else abs(r.visitors - r.v) <= 0.05 * r.v


def test_size_quantiles_are_within_one_percent_of_rank(spark, data_dir):
    manifest = read_table(spark, os.path.join(data_dir, "sf0.1"), "upload_files")
    got = {(r.site, r.env): r for r in files.upload_size_quantiles(manifest).collect()}
    by_group = {}
    for r in manifest.select("site", "env", "size").collect():
        by_group.setdefault((r.site, r.env), []).append(r.size)
    import math
    for key, sizes in by_group.items():
        sizes.sort()
        n = len(sizes)
        assert got[key].files == n
        tol = max(1, math.floor(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            value = getattr(got[key], col)
            lo, hi = sizes.index(value) + 1, n - sizes[::-1].index(value)
            assert lo - tol <= target <= hi + tol


def test_frequent_meta_keys_match_exact_counts(spark, data_dir):
    meta = read_table(spark, os.path.join(data_dir, "odd"), "site_postmeta")
    n = meta.count()
    exact = {r.meta_key: r["count"] for r in meta.groupBy("meta_key").count().collect()}
    got = {r.meta_key: (r.rows, r.share) for r in content.frequent_meta_keys(meta).collect()}
    assert set(got) == {k for k, c in exact.items() if c >= 0.01 * n}
    assert all(abs(got[k][0] - exact[k]) <= 0.001 * n for k in got)
    assert None in got or all(c < 0.01 * n for k, c in exact.items() if k is None)
