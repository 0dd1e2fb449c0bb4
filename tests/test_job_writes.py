"""Jobs whose steps write: rewritten tables, reset passwords, table drops and fleet reports."""

import json
import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from sitelake.jobs import catalog, fleet
from sitelake.plans.tables import apply_table_drops
from sitelake.schemas import SCHEMAS
from sitelake.sources.snapshots import read_written
from sitelake.sources.reports import read_report
from sitelake.sources.tables import read_table


def snapshot_dir(out, label, table):
    return os.path.join(out, label, "20240131T000000Z", table)


def test_applied_table_drops_snapshot_first_and_omit_planned_tables(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="drops-")
    plan = catalog.plan_table_drops(spark, root, apply=True, out=out).collect()
    before = read_written(spark, snapshot_dir(os.path.join(out, "before_drop"), "catalog", "site_tables"),
                          SCHEMAS["site_tables"])
    after = read_written(spark, snapshot_dir(os.path.join(out, "after_drop"), "catalog", "site_tables"),
                         SCHEMAS["site_tables"])
    assert before.count() == read_table(spark, root, "site_tables").count()
    assert before.count() - after.count() == sum(r.planned for r in plan)
    outcome = spark.read.parquet(os.path.join(out, "reports", "drop_outcome"))
    assert outcome.agg(F.sum("dropped"), F.sum("failed")).first() == (sum(r.planned for r in plan), 0)
    ranked = catalog.plan_table_drops(spark, root, selection=[1, 2, 3]).collect()
    assert ranked and all(r.safe + r.caution + r.danger <= 3 and r.planned == r.safe + r.caution for r in ranked)
    assert any(r.danger > 0 for r in ranked)


def test_drop_outcome_counts_repeated_tables_once_and_matches_null_sites(spark):
    rows = [
        ("a", "production", "wp_", "wp_redirection_logs", "BASE TABLE", "InnoDB", 10, 100, 0),
        ("a", "production", "wp_", "wp_redirection_logs", "BASE TABLE", "InnoDB", 10, 100, 0),
        ("a", "production", "wp_", "wp_posts", "BASE TABLE", "InnoDB", 5, 500, 0),
        ("a", "staging", "wp_", "wp_cache_items", "BASE TABLE", "InnoDB", 1, 10, 0),
        (None, "production", "wp_", "wp_stats", "BASE TABLE", "InnoDB", 1, 10, None),
        ("b", "production", "wp_", "wp_options", "BASE TABLE", "InnoDB", 1, 10, 0),
    ]
    cat = spark.createDataFrame(rows, SCHEMAS["site_tables"])
    out = tempfile.mkdtemp(prefix="drops-")
    got = {r.site: (r.dropped, r.failed) for r in apply_table_drops(spark, cat, datetime(2024, 1, 31), out).collect()}
    assert got == {"a": (1, 0), None: (1, 0)}
    after = read_written(spark, snapshot_dir(os.path.join(out, "after_drop"), "catalog", "site_tables"),
                         SCHEMAS["site_tables"])
    left = sorted((r.site or "", r.env, r.table_name) for r in after.collect())
    assert left == [("a", "production", "wp_posts"), ("a", "staging", "wp_cache_items"), ("b", "production", "wp_options")]


def test_fleet_update_report_writes_its_json_report(spark, data_dir):
    out = tempfile.mkdtemp(prefix="upd-")
    rows = fleet.fleet_update_report(spark, os.path.join(data_dir, "sf0.001"), report_dir=out).collect()
    doc = json.loads(read_report(spark, out))
    assert doc["operation"] == "wp_fleet_update" and doc["summary"]["total"] == len(rows)
    assert doc["summary"]["total"] == sum(doc["summary"][k] for k in ("succeeded", "failed", "skipped"))


def test_fleet_update_json_report_summarises_the_update_rows(spark, data_dir):
    for scale in ("sf0.001", "odd"):
        root = os.path.join(data_dir, scale)
        rows = fleet.fleet_update_report(spark, root, report_dir=tempfile.mkdtemp(prefix="upd-")).collect()
        (got,) = fleet.fleet_update_json_report(spark, root).collect()
        status = [r.status for r in rows]
        totals = (len(rows), sum(s in ("success", "dry-run") for s in status), status.count("failed"),
                  status.count("skipped"))
        assert (got.total, got.succeeded, got.failed, got.skipped) == totals
        assert got.skipped_names == sorted({r.name for r in rows if r.status == "skipped"})
        doc = json.loads(got.report_json)
        assert doc["operation"] == "wp_fleet_update" and doc["dry_run"] is True
        assert doc["summary"] == dict(zip(("total", "succeeded", "failed", "skipped"), totals))
        assert [e["name"] for e in doc["sites"]] == sorted(r.name for r in rows)

        def details(r):
            if r.status == "skipped":
                return {}
            return {"plugin_updates": r.plugin_updates, "theme_updates": r.theme_updates,
                    "core_update": r.core_update}
        want = sorted(json.dumps([r.name, r.status, details(r), r.errors]) for r in rows)
        have = sorted(json.dumps([e["name"], e["status"], e["details"], e["errors"]]) for e in doc["sites"])
        assert have == want

