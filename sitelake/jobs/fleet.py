"""Fleet jobs over the operators' site registries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelake.operators import components as comp_ops
from sitelake.operators import fleet as ops
from sitelake.session import new_run_dir
from sitelake.sources.reports import write_report
from sitelake.sources.tables import read_table


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fleet_registry")


def flatten_registry(spark: SparkSession, root: str) -> DataFrame:
    """One row per site server entry of the registry documents."""
    return ops.flatten_registry(_docs(spark, root))


def filter_sites(spark: SparkSession, root: str, only: Sequence[str] = (), exclude: Sequence[str] = ()) -> DataFrame:
    """Registry site names kept by the only and exclude globs."""
    return ops.filter_sites(ops.flatten_registry(_docs(spark, root)), only, exclude)


#: Per-entry fields the update report lists under each site's details.
UPDATE_DETAILS = ("plugin_updates", "theme_updates", "core_update")


def _update_rows(spark: SparkSession, root: str, only: Sequence[str], exclude: Sequence[str]) -> DataFrame:
    """Registry entries with the fleet's skip rules and, for live entries, their pending updates."""
    entries = ops.fleet_entries(_docs(spark, root), only, exclude, dry_run=True)
    updates = comp_ops.pending_updates(read_table(spark, root, "site_components"))
    joined = entries.join(updates, "site", "left")
    live = F.col("status") != "skipped"
    return joined.select(
        "doc_id", "name", "scope", "transport", "path", "url", "status",
        *[F.when(live, F.coalesce(F.col(c), F.lit(d))).alias(c)
          for c, d in (("plugin_updates", 0), ("theme_updates", 0), ("core_update", False))],
        "errors")


def fleet_update_report(spark: SparkSession, root: str, only: Sequence[str] = (), exclude: Sequence[str] = (),
                        report_dir: str | None = None) -> DataFrame:
    """Pending updates per local registry entry, with the fleet's skip rules; never installs anything.

    The run's JSON report is written to ``report_dir`` (a fresh folder under
    the checkpoint folder when not given).
    """
    report_dir = report_dir or new_run_dir(spark, "fleet_update")
    started = datetime.now(timezone.utc).replace(microsecond=0, tzinfo=None)
    rows = _update_rows(spark, root, only, exclude)
    if report_dir:
        write_report(ops.fleet_run_report(rows, "wp_fleet_update", True, F.lit(started),
                                          F.current_timestamp(), list(UPDATE_DETAILS)),
                     report_dir)
    return rows.select("doc_id", "name", "scope", "transport", "status", "plugin_updates", "theme_updates",
                       "core_update", "errors")


def fleet_update_json_report(spark: SparkSession, root: str, only: Sequence[str] = (),
                             exclude: Sequence[str] = ()) -> DataFrame:
    """Summary of a fleet update check: totals by outcome, skipped names and the JSON report document.

    The same row the cleanup run's report has; each live site's details are
    its pending plugin, theme and core updates.
    """
    started = datetime.now(timezone.utc).replace(microsecond=0, tzinfo=None)
    return ops.fleet_run_report(_update_rows(spark, root, only, exclude), "wp_fleet_update", True, F.lit(started),
                                F.current_timestamp(), list(UPDATE_DETAILS))
