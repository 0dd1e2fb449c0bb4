"""Jobs that write: cleanup runs, fleet runs, snapshots, compaction and landing.

Outputs go under ``out`` (a folder shared by the cluster); when it is not
given, a fresh folder under the session's ``spark.checkpoint.dir`` is used.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelake.jobs import as_datetime
from sitelake.operators import diff
from sitelake.operators import fleet as fleet_ops
from sitelake.plans import cleanup as plans
from sitelake.plans import revisions
from sitelake.schemas import SITE_DB_TABLES
from sitelake.session import new_run_dir
from sitelake.sources import snapshots, sql_export
from sitelake.sources.tables import read_table


def _tables(spark: SparkSession, root: str, names: Sequence[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


def apply_cleanup(spark: SparkSession, root: str, profiles: Sequence[str] = ("full", "safe"),
                  as_of: datetime | str | None = None, dry_run: bool = False, out: str | None = None) -> DataFrame:
    """Rows removed per profile, site and rule; applied runs write each profile's cleaned tables."""
    tables = _tables(spark, root, plans.CLEANUP_TABLES)
    components = read_table(spark, root, "site_components")
    out = None if dry_run else (out or new_run_dir(spark, "apply_cleanup"))
    missing = plans.written_missing_parents(spark, tables)

    def run(profile: str) -> DataFrame:
        return plans.apply_cleanup(spark, tables, as_datetime(as_of), profile, dry_run,
                                   None if out is None else os.path.join(out, profile), components, missing=missing).counts

    with ThreadPoolExecutor(max_workers=len(profiles)) as pool:
        counts = list(pool.map(run, profiles))
    return reduce(DataFrame.unionByName, counts)


def cleanup_until_settled(spark: SparkSession, root: str, as_of: datetime | str | None = None,
                          out: str | None = None) -> DataFrame:
    """Rows removed per site and run of repeated full cleanups, up to each site's first zero run."""
    out = out or new_run_dir(spark, "cleanup_until_settled")
    history, _ = plans.cleanup_until_settled(spark, _tables(spark, root, plans.CLEANUP_TABLES), as_datetime(as_of),
                                             out)
    return history


def site_db_optimise(spark: SparkSession, root: str, as_of: datetime | str | None = None,
                     skip_plugins: bool = False, out: str | None = None, dry_run: bool = False) -> DataFrame:
    """Full cleanup per site with before and after row and active plugin counts."""
    out = None if dry_run else (out or new_run_dir(spark, "site_db_optimise"))
    return plans.site_db_optimise(spark, _tables(spark, root, plans.CLEANUP_TABLES),
                                  read_table(spark, root, "site_components"), as_datetime(as_of), out, skip_plugins)


def fleet_db_optimise(spark: SparkSession, root: str, as_of: datetime | str | None = None, dry_run: bool = False,
                      only: Sequence[str] = (), exclude: Sequence[str] = (), out: str | None = None) -> DataFrame:
    """Fleet cleanup run: one row per registry site entry with its status and counts."""
    out = out or new_run_dir(spark, "fleet_db_optimise")
    return plans.fleet_db_optimise(spark, read_table(spark, root, "fleet_registry"),
                                   _tables(spark, root, plans.CLEANUP_TABLES), as_datetime(as_of), dry_run, only,
                                   exclude, out)


def fleet_run_report(spark: SparkSession, root: str, as_of: datetime | str | None = None,
                     out: str | None = None) -> DataFrame:
    """Summary of a dry fleet cleanup run: totals, skipped names and the JSON report."""
    started = F.current_timestamp()
    rows = plans.fleet_db_optimise(spark, read_table(spark, root, "fleet_registry"),
                                   _tables(spark, root, plans.CLEANUP_TABLES), as_datetime(as_of), True, (), (), out)
    return fleet_ops.fleet_run_report(rows, "wp_fleet_db_optimise", True, started, F.current_timestamp(),
                                      [*plans.FLEET_COUNT_COLUMNS, "db_optimised"])


def snapshot_tables(spark: SparkSession, root: str, label: str = "backup", as_of: datetime | str | None = None,
                    out: str | None = None, names: Sequence[str] = SITE_DB_TABLES) -> DataFrame:
    """Export every site table to a labelled, timestamped snapshot; rows per table and site."""
    out = out or new_run_dir(spark, "snapshots")
    return snapshots.snapshot_tables(spark, _tables(spark, root, names), out, label, as_datetime(as_of))


def compact_tables(spark: SparkSession, root: str, target_bytes: int = snapshots.TARGET_FILE_BYTES,
                   out: str | None = None, names: Sequence[str] = ("site_postmeta", "site_posts")) -> DataFrame:
    """Rewrite site tables into fewer, larger files per site; rows before and after per table."""
    out = out or new_run_dir(spark, "compact")
    return snapshots.compact_tables(spark, _tables(spark, root, names), out, target_bytes)


INGEST_TABLES = ("site_posts", "site_postmeta", "site_options", "site_actions", "site_users", "site_components",
                 "site_tables")


def ingest_site_tables(spark: SparkSession, root: str, out: str | None = None, label: str = "landed") -> DataFrame:
    """Land the raw site tables with declared schemas, exact repeats removed; counts per table."""
    out = out or new_run_dir(spark, "lake")
    return snapshots.ingest_site_tables(spark, root, out, INGEST_TABLES, label)


def cleanup_report(spark: SparkSession, root: str, as_of: datetime | str | None = None,
                   skip_plugins: bool = False) -> DataFrame:
    """Per site, before and after a full cleanup: database size, postmeta rows and active plugins."""
    return plans.cleanup_report(_tables(spark, root, plans.CLEANUP_TABLES), read_table(spark, root, "site_components"),
                                as_datetime(as_of), skip_plugins)


def trim_post_revisions(spark: SparkSession, root: str, keeps: Sequence[int] = (revisions.KEPT_REVISIONS, 1), dry_run: bool = False,
                        out: str | None = None) -> DataFrame:
    """Surplus revisions and their meta rows for each number of revisions to keep; applied runs write both tables without them."""
    posts, postmeta = (read_table(spark, root, t) for t in ("site_posts", "site_postmeta"))
    out = None if dry_run else (out or new_run_dir(spark, "revisions"))
    return reduce(DataFrame.unionByName, [
        revisions.trim_post_revisions(posts, postmeta, keep, out and os.path.join(out, f"keep={keep}")) for keep in keeps])


def export_sql_dumps(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write each site's tables as a MySQL dump; rows, NULLs and bytes of text per table, as read back from it."""
    return sql_export.export_sql_dumps(spark, _tables(spark, root, tuple(sql_export.DUMPED)), read_table(spark, root, "site_tables"),
                                       out or new_run_dir(spark, "sql_dumps"))


def snapshot_diff(spark: SparkSession, root: str, later_root: str, out: str | None = None) -> DataFrame:
    """Rows added, removed, changed and left the same per table and site between the tables of two folders."""
    names = tuple(sql_export.DUMPED)
    return diff.snapshot_diff(_tables(spark, root, names), _tables(spark, later_root, names), out or new_run_dir(spark, "diff"))
