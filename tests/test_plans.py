"""Physical plans: Python runs only where values need the serialized-data helper."""

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F
from sitelake.operators import cleanup as ops
from sitelake.plans import cleanup as plans
from sitelake.sources.tables import read_table

#: Jobs that only read; the others write snapshots, reports or stream sinks when called.
READ_ONLY = ("cleanup", "catalog", "components", "options", "files", "logs", "cdn", "content")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_a_fleet_run_equals_the_union_of_single_site_runs(spark, data_dir):
    from datetime import datetime
    root = os.path.join(data_dir, "sf0.01")
    opts, meta, posts = (read_table(spark, root, t) for t in ("site_options", "site_postmeta", "site_posts"))
    as_of = datetime(2024, 1, 31)
    fleet = {tuple(r) for r in ops.fleet_cleanup_counts(opts, meta, posts, as_of).collect()}
    sites = sorted(r.site for r in opts.select("site").distinct().collect())[:4]
    single = set()
    for site in sites:
        only = [df.filter(F.col("site") == site) for df in (opts, meta, posts)]
        single |= {tuple(r) for r in ops.fleet_cleanup_counts(*only, as_of).collect()}
    assert single == {r for r in fleet if r[0] in sites}


def test_meta_rows_are_not_shuffled_to_find_orphans(spark, data_dir):
    from datetime import datetime
    tables = {t: read_table(spark, os.path.join(data_dir, "sf0.001"), t) for t in plans.CLEANUP_TABLES}
    missing = plans.written_missing_parents(spark, tables)
    labelled = ops.label_cleanup(tables, datetime(2024, 1, 31), ops.PROFILES["full"], missing=missing)
    text = plan_text(labelled["site_postmeta"])
    assert "BroadcastHashJoin" in text and "Exchange hashpartitioning" not in text
    text = plan_text(ops.missing_parents(tables["site_postmeta"], tables["site_posts"]))
    assert "meta_value" not in text
