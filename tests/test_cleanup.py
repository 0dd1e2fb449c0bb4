"""Cleanup rules: edge cases on small built rows, and run invariants on the odd tables."""

import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from sitelake.operators import cleanup as ops
from sitelake.plans import cleanup as plans
from sitelake.schemas import SCHEMAS
from sitelake.sources.tables import read_table

AS_OF = datetime(2024, 1, 31)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def test_null_predicates_and_cutoffs_keep_rows(spark):
    posts = frame(spark, "site_posts", [
        ("a", 1, 1, datetime(2024, 1, 24), None, "auto-draft", "post", "t", "n", "c", "g", 0),
        ("a", 2, 1, datetime(2024, 1, 23, 23, 59), None, "Auto-Draft", "post", "t", "n", "c", "g", 0),
        ("a", 3, 1, None, None, "auto-draft", "post", "t", "n", "c", "g", 0),
    ])
    assert [r.ID for r in ops.stale_auto_drafts(posts, AS_OF).collect()] == [2]
    meta = frame(spark, "site_postmeta", [
        ("a", 1, 1, None, "1"), ("a", 2, 1, "_edit_lock", None), ("a", 3, 1, " _edit_lock", "1"),
        ("a", 4, 1, "_Edit_Lock", "1700000000:1"), ("a", 5, 1, "_edit_lock", "1706054400:1"),
    ])
    assert [r.meta_id for r in ops.stale_edit_markers(meta, AS_OF).collect()] == [4]


def test_orphans_join_on_site_and_null_parent_is_orphan(spark):
    posts = frame(spark, "site_posts", [("a", 1, 1, None, None, "publish", "post", "t", "n", "c", "g", 0)])
    meta = frame(spark, "site_postmeta", [("a", 1, 1, "k", "v"), ("b", 2, 1, "k", "v"), ("a", 3, None, "k", "v"),
                                          ("a", 3, None, "k", "v")])
    assert sorted(r.meta_id for r in ops.orphaned_meta(meta, posts).collect()) == [2, 3, 3]


def test_transient_value_rows_need_an_expired_timeout(spark):
    options = frame(spark, "site_options", [
        ("a", 1, "_transient_timeout_x", "100", "no"), ("a", 2, "_transient_X", "v", "no"),
        ("a", 3, "_transient_y", "v", "no"), ("a", 4, "_site_transient_timeout_z", "1", "no"),
        ("a", 5, "_transient_timeout_w", "9999999999", "no"), ("a", 6, "_transient_w", "v", "no"),
        ("b", 7, "_transient_x", "v", "no"),
    ])
    got = sorted((r.option_id, r.role) for r in ops.expired_transients(options, AS_OF).collect())
    assert got == [(1, "timeout"), (2, "value")]


def test_first_matching_rule_wins_and_kept_plus_removed_is_input(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    tables = {n: read_table(spark, root, n) for n in plans.CLEANUP_TABLES}
    for profile in ("full", "safe"):
        labelled = ops.label_cleanup(tables, AS_OF, ops.PROFILES[profile])
        kept = ops.kept_tables(labelled)
        for name in ("site_options", "site_actions", "site_posts", "site_postmeta"):
            removed = labelled[name].filter(F.col("_rule").isNotNull()).drop("_rule")
            both = kept[name].unionByName(removed)
            assert both.exceptAll(tables[name]).count() == 0 and tables[name].exceptAll(both).count() == 0
        counts = ops.removed_counts(labelled, ops.PROFILES[profile])
        n_sites = tables["site_options"].select("site").union(tables["site_tables"].select("site")) \
            .union(tables["site_postmeta"].select("site")).union(tables["site_posts"].select("site")) \
            .union(tables["site_actions"].select("site")).distinct().count()
        assert counts.count() == n_sites * len(ops.PROFILES[profile].rules)
    meta_rules = ops.label_cleanup(tables, AS_OF, ops.PROFILES["full"])["site_postmeta"]
    orphan_locks = (ops.with_orphan_flag(tables["site_postmeta"], ops.missing_parents(tables["site_postmeta"], tables["site_posts"]))
                    .filter(F.col("_orphan") & ops.stale_edit_marker(AS_OF)).count())
    assert orphan_locks > 0
    assert meta_rules.filter(F.col("_rule") == "stale_edit_markers").join(
        ops.orphaned_meta(tables["site_postmeta"], tables["site_posts"]), ["site", "meta_id"], "left_semi").count() == 0


def test_dry_run_counts_equal_applied_counts_and_write_nothing(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    tables = {n: read_table(spark, root, n) for n in plans.CLEANUP_TABLES}
    comps = read_table(spark, root, "site_components")
    out = tempfile.mkdtemp(prefix="cleanup-")
    dry = plans.apply_cleanup(spark, tables, AS_OF, "full", dry_run=True, out_root=out, components=comps)
    assert os.listdir(out) == []
    applied = plans.apply_cleanup(spark, tables, AS_OF, "full", dry_run=False, out_root=out, components=comps)
    assert dry.counts.exceptAll(applied.counts).count() == 0 and applied.counts.exceptAll(dry.counts).count() == 0
    for name in ("site_options", "site_posts", "site_postmeta", "site_actions"):
        assert applied.kept[name].exceptAll(dry.kept[name]).count() == 0
        assert applied.kept[name].count() == dry.kept[name].count()
    removed = sum(r.rows_removed for r in applied.counts.filter(F.col("rule") != "truncate_tables").collect())
    lake = ("site_options", "site_posts", "site_postmeta", "site_actions")
    assert removed == sum(tables[t].count() - applied.kept[t].count() for t in lake)
    plugins_after = applied.kept["site_components"].filter(
        (F.col("name") == "jetpack") & (F.col("env") == "production") & (F.col("status") == "active")).count()
    assert plugins_after == 0


def test_cleanup_settles_and_removed_rows_add_up(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    tables = {n: read_table(spark, root, n) for n in plans.CLEANUP_TABLES}
    history, snap = plans.cleanup_until_settled(spark, tables, AS_OF, tempfile.mkdtemp(prefix="settle-"))
    rows = history.collect()
    last = {}
    for r in rows:
        last[r.site] = max(last.get(r.site, (0, 0)), (r.run, r.rows_removed))
    assert all(v[1] == 0 for v in last.values())
    lake_tables = ("site_options", "site_actions", "site_posts", "site_postmeta")
    before = sum(tables[t].count() for t in lake_tables)
    after = sum(snap.read(spark, t).count() for t in lake_tables)
    truncated = sum(r.rows_removed for r in plans.apply_cleanup(spark, tables, AS_OF, "full", dry_run=True)
                    .counts.filter(F.col("rule") == "truncate_tables").collect())
    assert sum(r.rows_removed for r in rows) == before - after + truncated
    assert max(r.run for r in rows) >= 2


def test_cleanup_report_never_reports_negative_savings(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    tables = {n: read_table(spark, root, n) for n in plans.CLEANUP_TABLES}
    comps = read_table(spark, root, "site_components")
    rows = plans.cleanup_report(tables, comps, AS_OF).collect()
    kept = ops.kept_tables(ops.label_cleanup(tables, AS_OF, ops.PROFILES["full"]))["site_postmeta"]
    kept_per_site = {r.site: r["count"] for r in kept.groupBy("site").count().collect()}
    for r in rows:
        assert 0 <= r.db_bytes_after <= r.db_bytes_before and r.bytes_saved == r.db_bytes_before - r.db_bytes_after
        assert r.postmeta_after == kept_per_site.get(r.site, 0) <= r.postmeta_before
        assert r.size_before.endswith(("GB", "MB", "KB", " B"))


def settle_by_rerun(tables, as_of, max_runs=20):
    """Brute force: run the whole full profile on its own output until a run removes nothing."""
    current = dict(tables)
    history = {}
    for run in range(1, max_runs + 1):
        labelled = ops.label_cleanup(current, as_of, ops.PROFILES["full"])
        counts = ops.removed_counts(labelled, ops.PROFILES["full"]).groupBy("site").agg(F.sum("rows_removed"))
        for site, n in counts.collect():
            history[(site, run)] = n
        if sum(v for (s, r), v in history.items() if r == run) == 0:
            break
        current = ops.kept_tables(labelled)
    return history, current


def test_settling_matches_rerunning_the_whole_cleanup(spark, data_dir):
    for scale in ("odd", "sf0.01"):
        root = os.path.join(data_dir, scale)
        tables = {n: read_table(spark, root, n) for n in plans.CLEANUP_TABLES}
        want, final = settle_by_rerun(tables, AS_OF)
        history, snap = plans.cleanup_until_settled(spark, tables, AS_OF, tempfile.mkdtemp(prefix="settle-"))
        got = {(r.site, r.run): r.rows_removed for r in history.collect()}
        first_zero = {}
        for (site, run), n in sorted(want.items(), key=lambda kv: kv[0][1]):
            if n == 0 and site not in first_zero:
                first_zero[site] = run
        assert got == {k: v for k, v in want.items() if k[1] <= first_zero[k[0]]}
        for name in ("site_options", "site_actions", "site_posts", "site_postmeta"):
            settled = snap.read(spark, name)
            assert settled.exceptAll(final[name]).count() == 0 and final[name].exceptAll(settled).count() == 0
