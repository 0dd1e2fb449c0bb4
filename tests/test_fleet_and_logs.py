"""Registry flattening, fleet run statuses and reports, and plugin trial triage."""

import json
import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from sitelake.operators import fleet, logs
from sitelake.plans import cleanup as plans
from sitelake.sources.reports import read_report
from sitelake.sources.tables import read_table


def registry(spark, docs):
    rows = [(i, "ws", datetime(2024, 1, 1), d) for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, "doc_id long, workstation string, captured_at timestamp, json string")


# Made-up registry: local, remote (with an invented password), typed, unknown and unrelated servers.
DOC = json.dumps({
    "mcpServers": {
        "wordpress-alpha": {"type": "stdio", "command": "wp", "args": ["--path=/srv/a", "--url=https://a.local",
                                                                       "--path=/srv/other"]},
        "wordpress-beta": {"command": "npx", "args": ["-y", "mcp-wordpress-remote@latest"],
                           "env": {"WP_API_URL": "https://beta.example/wp-json", "WP_API_PASSWORD": "made-up"}},
        "wordpress-gamma": {"type": "sse", "url": "https://g.example/sse"},
        "wordpress-delta": {"command": "node", "args": []},
        "wordpress-nopath": {"command": "wp", "args": ["--url=https://n.local"]},
        "files": {"command": "npx", "args": ["fs-server"]},
    },
    "projects": {"/p": {"mcpServers": {"wordpress-alpha": {"command": "wp", "args": ["--path=/srv/p"]}}}},
})


def test_flatten_registry(spark):
    df = fleet.flatten_registry(registry(spark, [DOC, "{not json"]))
    got = {(r.name, r.scope): (r.transport, r.path, r.url) for r in df.collect()}
    assert got == {
        ("wordpress-alpha", "user"): ("stdio-local", "/srv/a", "https://a.local"),
        ("wordpress-beta", "user"): ("http-proxy", "", "https://beta.example/wp-json"),
        ("wordpress-gamma", "user"): ("sse", "", ""),
        ("wordpress-delta", "user"): ("unknown", "", ""),
        ("wordpress-nopath", "user"): ("stdio-local", "", "https://n.local"),
        ("wordpress-alpha", "project:/p"): ("stdio-local", "/srv/p", ""),
    }
    assert "made-up" not in str(df.collect())


def test_site_globs_exclude_wins(spark):
    names = spark.createDataFrame([("wordpress-shop",), ("wordpress-shopping",), ("blog",)], "name string")
    assert [r.name for r in fleet.filter_sites(names, ["sh*"], ["shop"]).collect()] == ["wordpress-shopping"]
    assert fleet.filter_sites(names).count() == 3


def test_fleet_statuses_and_report(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    tables = {n: read_table(spark, root, n) for n in plans.CLEANUP_TABLES}
    out = tempfile.mkdtemp(prefix="fleet-")
    rows = plans.fleet_db_optimise(spark, registry(spark, [DOC]), tables, datetime(2024, 1, 31), dry_run=True,
                                   out_root=out)
    got = {(r.name, r.scope): (r.status, r.errors, r.db_optimised) for r in rows.collect()}
    assert got[("wordpress-beta", "user")] == ("skipped", ["remote site — not implemented in v1"], False)
    assert got[("wordpress-gamma", "user")] == ("skipped", ["unknown transport: sse"], False)
    assert got[("wordpress-nopath", "user")] == ("skipped", ["path not found: "], False)
    assert got[("wordpress-alpha", "user")] == ("dry-run", [], False)
    report = fleet.fleet_run_report(rows, "wp_fleet_db_optimise", True, F.current_timestamp(),
                                    F.current_timestamp(), list(plans.FLEET_COUNT_COLUMNS)).first()
    assert report.total == report.succeeded + report.failed + report.skipped == 6
    doc = json.loads(report.report_json)
    assert doc["summary"]["skipped"] == 4 and len(doc["sites"]) == 6
    beta = [s for s in doc["sites"] if s["name"] == "wordpress-beta"][0]
    assert beta["path"] is None and beta["details"] == {}
    alpha = [s for s in doc["sites"] if s["name"] == "wordpress-alpha"][0]
    assert set(alpha["details"]) == set(plans.FLEET_COUNT_COLUMNS) and alpha["errors"] == []
    assert list(doc) == ["operation", "started_at", "finished_at", "dry_run", "sites", "summary"]
    reports = [dp for dp, _, _ in os.walk(out) if dp.endswith("report.json")]
    assert len(reports) == 1
    assert json.loads(read_report(spark, os.path.dirname(reports[0])))["dry_run"] is True
    empty = fleet.fleet_run_report(rows.limit(0), "x", True, F.current_timestamp(), F.current_timestamp(), [])
    assert tuple(empty.first()[2:6]) == (0, 0, 0, 0)


def trials(spark, rows):
    return spark.createDataFrame(rows, "site string, trial int, plugin string, deactivated boolean, "
                                       "reachable boolean, started_at timestamp, log_lines array<string>")


def test_culprits(spark):
    fatal, ok = "[x] PHP Fatal error: boom 12", "[x] PHP Notice: a fatal error handler"
    df = trials(spark, [
        ("s", 0, None, None, True, None, [ok, fatal, fatal, fatal, fatal]),
        ("s", 1, "a", True, True, None, [ok]), ("s", 2, "b", True, True, None, [fatal]),
        ("s", 3, "c", False, True, None, []), ("s", 4, "d", True, False, None, None),
        ("s", 5, "wordfence", True, True, None, []), ("s", 6, "e", True, True, None, None),
        ("clean", 0, None, None, True, None, [ok]), ("clean", 1, "a", True, True, None, []),
        ("down", 0, None, None, False, None, None), ("down", 1, "a", True, True, None, []),
    ])
    got = {(r.site, r.trial): r.verdict for r in logs.isolate_culprits(df).collect()}
    assert got == {("s", 1): "culprit", ("s", 2): "still_failing", ("s", 3): "deactivate_failed",
                   ("s", 4): "unreachable", ("s", 6): "culprit", ("down", 1): "culprit"}
    diag = {r.site: (r.baseline_state, r.culprits, r.trials_run, len(r.baseline_fatal))
            for r in logs.plugin_diagnostics(df).collect()}
    assert diag == {"s": ("fatal", ["a", "e"], 5, 3), "clean": ("clean", [], 0, 0), "down": ("unreachable", ["a"], 1, 0)}
    lines = logs.fatal_error_lines(df).filter(F.col("site") == "s").collect()
    assert sorted((r.trial, r.line_no) for r in lines) == [(0, 2), (0, 3), (0, 4), (2, 1)]
    sig = logs.fatal_error_summary(df).filter(F.col("site") == "s").first()
    assert (sig.signature, sig.occurrences, sig.trials, sig.first_trial) == ("PHP Fatal error: boom N", 5, 2, 0)


def test_only_the_site_that_fails_is_marked_failed(spark, data_dir, monkeypatch, tmp_path):
    tables = {n: read_table(spark, os.path.join(data_dir, "sf0.001"), n) for n in plans.CLEANUP_TABLES}
    names = [r.site for r in tables["site_posts"].select("site").distinct().orderBy("site").collect()]
    bad, write = names[3], plans.write_snapshot

    def write_unless_bad(kept, *args):
        done = write(kept, *args)
        if kept["site_posts"].where(F.col("site") == bad).count():
            raise OSError("made up for the test")
        return done

    monkeypatch.setattr(plans, "write_snapshot", write_unless_bad)
    sites = spark.createDataFrame([(n,) for n in names], "site string")
    as_of = datetime(2024, 1, 31)
    failed, written = plans._write_cleaned_sites(sites, tables, as_of, str(tmp_path))
    assert failed == {bad: "cleanup failed: OSError: made up for the test"}
    plans.list_cleaned_parts(spark, written, str(tmp_path))
    kept = plans.ops.kept_tables(plans.ops.label_cleanup(tables, as_of, plans.ops.PROFILES["safe"]))
    for name, cleaned in plans.read_cleaned_sites(spark, str(tmp_path)).items():
        want = kept[name].where((F.col("site") != bad) & F.col("site").isin(names))
        assert sorted(map(repr, cleaned.collect())) == sorted(map(repr, want.collect())), name
