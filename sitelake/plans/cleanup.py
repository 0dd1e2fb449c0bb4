"""Cleanup runs over all sites: dry runs, applied runs, runs until settled, and fleet runs.

An applied run writes the cleaned tables as a new snapshot (compacted as
they are written, so compaction is always the last step) and never
touches its input. A dry run computes the same counts and writes nothing.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelake.functions.exprs import human_bytes
from sitelake.functions.sites import restrict_to_sites
from sitelake.operators import catalog as catalog_ops
from sitelake.operators import cleanup as ops
from sitelake.operators import components as comp_ops
from sitelake.operators import fleet as fleet_ops
from sitelake.schemas import SCHEMAS
from sitelake.session import ensure_checkpoint_dir, new_run_dir
from sitelake.sources.reports import write_report
from sitelake.sources.snapshots import (
    Snapshot, read_written, snapshot_outputs, write_concurrently, write_snapshot, write_table,
)

CLEANUP_TABLES = ("site_options", "site_actions", "site_posts", "site_postmeta", "site_tables")


@dataclass
class CleanupRun:
    """Rows removed per (profile, site, rule), the kept tables and, for applied runs, the snapshot written."""

    counts: DataFrame
    kept: dict[str, DataFrame]
    snapshot: Snapshot | None = None


def written_missing_parents(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """The parent ids that meta rows name and no post has, written to the shared work folder for all that need them."""
    missing = ops.missing_parents(tables["site_postmeta"], tables["site_posts"])
    path = new_run_dir(spark, "missing_parents")
    missing.write.parquet(path)
    return read_written(spark, path, missing.schema)


def apply_cleanup(spark: SparkSession, tables: Mapping[str, DataFrame], as_of: datetime, profile: str = "full",
                  dry_run: bool = False, out_root: str | None = None, components: DataFrame | None = None,
                  skip_plugins: bool = False, missing: DataFrame | None = None) -> CleanupRun:
    """Run a cleanup profile over every site.

    Each row is counted under the first rule of the profile that removes
    it; orphans are judged against the posts as they were before the run.
    A full run also switches plugins (the cleanup plugin profile) unless
    ``skip_plugins``. An applied run writes the tables the profile changes;
    the others stay as they are (``kept`` returns them unchanged). Runs of
    several profiles can share ``missing``, from :func:`written_missing_parents`.
    """
    prof = ops.PROFILES[profile]
    missing = written_missing_parents(spark, tables) if missing is None else missing
    labelled = ops.label_cleanup({t: tables[t] for t in CLEANUP_TABLES}, as_of, prof, missing=missing)
    if dry_run:
        return CleanupRun(ops.removed_counts(labelled, prof), ops.kept_tables(labelled))
    if out_root is None:
        raise ValueError("an applied cleanup needs out_root for its snapshot")
    kept = {t: df for t, df in ops.kept_tables(labelled).items() if t in ops.changed_tables(prof)}
    if profile == "full" and components is not None and not skip_plugins:
        plan = comp_ops.plan_plugin_states(components, "cleanup")
        kept["site_components"] = comp_ops.apply_plugin_plan(components, plan)
    counts = ops.removed_counts(labelled, prof)
    counts_path = os.path.join(out_root, "reports", f"removed_{profile}")
    base, outputs = snapshot_outputs(kept, out_root, f"cleanup_{profile}", as_of)
    rows = write_concurrently({**outputs, "_counts": (counts, counts_path, ())})
    snap = Snapshot(base, {k: v[1] for k, v in outputs.items()}, {k: rows[k] for k in outputs})
    written = {t: snap.read(spark, t) for t in snap.paths}
    untouched = {t: tables[t] for t in CLEANUP_TABLES if t not in written}
    return CleanupRun(read_written(spark, counts_path, counts.schema), {**untouched, **written}, snap)


def cleanup_until_settled(spark: SparkSession, tables: Mapping[str, DataFrame], as_of: datetime,
                          out_root: str | None = None) -> tuple[DataFrame, Snapshot | None]:
    """Repeat the full cleanup on its own output until a run removes nothing.

    Returns rows removed per (site, run) up to each site's first zero run,
    and the settled tables' snapshot when ``out_root`` is given.

    Three runs always settle a site. After the first, every rule except the
    orphan rule depends only on its own row and the fixed ``as_of`` (or, for
    transient values, on timeout rows that are gone), so it cannot fire
    again. The second removes the meta of posts that the first removed, and
    the third finds nothing.
    """
    ensure_checkpoint_dir(spark)
    prof = ops.PROFILES["full"]
    first = {t: tables[t] for t in CLEANUP_TABLES}
    labelled = ops.label_cleanup(first, as_of, prof, missing=written_missing_parents(spark, tables))
    kept = ops.kept_tables(labelled)
    gone_posts = ops.parent_keys(labelled["site_posts"].filter(F.col("_rule").isNotNull())).checkpoint()
    keys = ["site", "_key", "_no_parent_id"]
    meta = kept["site_postmeta"]
    orphaned = ops.salted_parent_key(meta).join(gone_posts, keys, "left_semi")
    kept["site_postmeta"] = ops.salted_parent_key(meta).join(gone_posts, keys, "left_anti").select(*meta.columns)
    removed = ops.sum_by_site(
        [ops.removed_counts(labelled, prof).select("site", F.col("rows_removed").alias("first")),
         orphaned.select("site", F.lit(1).alias("second"))], ["first", "second"]).checkpoint()
    runs = [F.struct(F.lit(k).alias("run"), rows.alias("rows_removed"))
            for k, rows in enumerate((F.col("first"), F.col("second"), F.lit(0).cast("bigint")), 1)]
    needed = (F.when(F.col("first") == 0, F.array(*runs[:1])).when(F.col("second") == 0, F.array(*runs[:2]))
              .otherwise(F.array(*runs)))
    snap = write_snapshot(kept, out_root, "settled", as_of) if out_root else None
    return removed.select("site", F.inline(needed)), snap


def active_plugins_after(components: DataFrame, skip_plugins: bool = False) -> DataFrame:
    """Per site: active production plugins after a full cleanup's plugin switches."""
    plugins = comp_ops.plugins(components)
    if skip_plugins:
        return plugins.groupBy("site").agg(F.count_if(F.col("status") == "active").cast("bigint")
                                           .alias("active_plugins_after"))
    prof = comp_ops.PLUGIN_PROFILES["cleanup"]
    stays = (F.col("status") == "active") & ~F.col("name").isin(list(prof.deactivate))
    added = F.col("name").isin(list(prof.activate)) & (F.col("status") != "active")
    return plugins.groupBy("site").agg((F.count_if(stays) + F.count_if(added)).cast("bigint")
                                       .alias("active_plugins_after"))


def site_db_optimise(spark: SparkSession, tables: Mapping[str, DataFrame], components: DataFrame, as_of: datetime,
                     out_root: str | None = None, skip_plugins: bool = False) -> DataFrame:
    """Full cleanup of each site with before and after row counts and active plugin counts.

    With ``out_root`` the cleaned tables are written as a new snapshot
    (compacted last), with rows removed per rule, and the five largest
    tables and queue status after the run are written next to it.
    """
    counted = ("site_posts", "site_postmeta", "site_options", "site_actions")
    short = {"site_posts": "posts", "site_postmeta": "postmeta", "site_options": "options", "site_actions": "actions"}
    run = apply_cleanup(spark, tables, as_of, "full", dry_run=out_root is None, out_root=out_root,
                        components=components, skip_plugins=skip_plugins)
    parts = [tables[t].select("site", F.lit(1).alias(f"{short[t]}_before")) for t in counted]
    parts += [run.kept[t].select("site", F.lit(1).alias(f"{short[t]}_after")) for t in counted]
    truncated = ops.truncate_tables(tables["site_tables"]).select("site", F.col("rows_removed").alias("truncated_rows"))
    active = comp_ops.plugins(components).select("site", (F.col("status") == "active").cast("int")
                                                 .alias("active_plugins_before"))
    parts += [truncated, active, tables["site_tables"].select("site"), components.select("site")]
    cols = [f"{short[t]}_{w}" for t in counted for w in ("before", "after")] + ["truncated_rows",
                                                                                "active_plugins_before"]
    totals = ops.sum_by_site(parts, cols)
    after = active_plugins_after(components, skip_plugins)
    if out_root is not None:
        kept_catalog = run.kept["site_tables"]
        write_table(catalog_ops.largest_tables(kept_catalog), os.path.join(out_root, "reports", "largest_tables"),
                    partition_by=())
        write_table(ops.action_status_counts(run.kept["site_actions"]),
                    os.path.join(out_root, "reports", "action_status_counts"), partition_by=())
    return (totals.join(after, "site", "left")
            .select("site", "posts_before", "posts_after", "postmeta_before", "postmeta_after", "options_before",
                    "options_after", "actions_before", "actions_after", "truncated_rows", "active_plugins_before",
                    F.coalesce("active_plugins_after", F.lit(0)).cast("bigint").alias("active_plugins_after")))


# --- fleet runs ----------------------------------------------------------------------------

FLEET_COUNT_COLUMNS = ("transients_expired", "orphaned_postmeta", "auto_drafts", "edit_locks")


def _write_cleaned_sites(sites: DataFrame, tables: Mapping[str, DataFrame], as_of: datetime, root: str,
                         missing: DataFrame | None = None, halvings: int = 0, part: int = 0) -> tuple[dict[str, str], list[Snapshot]]:
    """Write the safe cleanup of all ``sites`` (one row each) in one pass; the error of each site that fails alone, and what was written.

    Only if the pass fails are the sites halved, by a hash of their names,
    and each half is written on its own, until the sites that fail stand
    alone. Every pass has a new folder under ``root``. A pass that fails may
    leave some tables there; only the snapshots returned count.
    """
    own = sites.where(F.pmod(F.xxhash64("site"), F.lit(1 << halvings)) == part)
    some = [row.site for row in own.limit(2).collect()]
    if not some:
        return {}, []
    scoped = {t: restrict_to_sites(tables[t], own) for t in ("site_options", "site_posts", "site_postmeta")}
    unused = {t: tables[t].limit(0) for t in ("site_actions", "site_tables")}
    kept = ops.kept_tables(ops.label_cleanup({**scoped, **unused}, as_of, ops.PROFILES["safe"], missing=missing))
    try:
        return {}, [write_snapshot({t: kept[t] for t in scoped}, os.path.join(root, f"part-{part}-of-{1 << halvings}"), "cleaned", as_of)]
    except Exception as error:
        if len(some) == 1:
            reason = next(iter(str(error).splitlines()), "")
            return {some[0]: f"cleanup failed: {type(error).__name__}: {reason}"}, []
    (failed, written), (others, more) = (_write_cleaned_sites(sites, tables, as_of, root, missing, halvings + 1, half)
                                         for half in (part, part + (1 << halvings)))
    return failed | others, written + more


def list_cleaned_parts(spark: SparkSession, written: Sequence[Snapshot], root: str) -> None:
    """Write which folders hold the cleaned tables of a fleet run, once all are complete."""
    rows = [(table, path) for snapshot in written for table, path in snapshot.paths.items()]
    spark.createDataFrame(rows, "table_name string, path string").coalesce(1).write.parquet(os.path.join(root, "parts"))


def read_cleaned_sites(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The cleaned tables of the fleet run in folder ``root``, each row once, whatever failed passes left there."""
    parts = spark.read.parquet(os.path.join(root, "parts")).collect()
    return {table: reduce(DataFrame.unionByName, [read_written(spark, p.path, SCHEMAS[table]) for p in parts if p.table_name == table])
            for table in {p.table_name for p in parts}}


def fleet_db_optimise(spark: SparkSession, docs: DataFrame, tables: Mapping[str, DataFrame], as_of: datetime,
                      dry_run: bool = False, only: Sequence[str] = (), exclude: Sequence[str] = (),
                      out_root: str | None = None) -> DataFrame:
    """Fleet cleanup run over the local sites of the registries; one row per registry entry.

    Successful sites get the safe cleanup written as a new snapshot in one
    pass over the tables, to be read by :func:`read_cleaned_sites`. A site that makes it fail is found by halving; its
    entries are marked failed, and the others and the report go on. With
    ``out_root`` the JSON report is written too; a dry run writes nothing
    but the report.
    """
    started = datetime.now(timezone.utc).replace(microsecond=0, tzinfo=None)
    entries = fleet_ops.fleet_entries(docs, only, exclude, dry_run).persist()
    counts = ops.fleet_cleanup_counts(tables["site_options"], tables["site_postmeta"], tables["site_posts"], as_of)
    if not dry_run and out_root is not None:
        live_sites = entries.where((F.col("status") == "success") & F.col("site").isNotNull()).select("site").distinct()
        cleaned = os.path.join(out_root, "fleet_safe", uuid.uuid4().hex)
        failed, written = _write_cleaned_sites(live_sites, tables, as_of, cleaned, written_missing_parents(spark, tables))
        list_cleaned_parts(spark, written, cleaned)
        if failed:
            reason = spark.createDataFrame(list(failed.items()), "site string, _error string")
            entries = entries.join(reason, "site", "left")
            entries = entries.withColumn("errors", F.when(F.col("_error").isNotNull(), F.array("_error"))
                                         .otherwise(F.col("errors")))
            entries = entries.withColumn("status", F.when(F.col("_error").isNotNull(), F.lit("failed"))
                                         .otherwise(F.col("status"))).drop("_error")
    live = F.col("status") != "skipped"
    rows = entries.join(counts, "site", "left").select(
        "doc_id", "name", "scope", "transport", "path", "url", "status",
        *[F.when(live, F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c) for c in FLEET_COUNT_COLUMNS],
        (F.col("status") == "success").alias("db_optimised"), "errors")
    if out_root is not None:
        report = fleet_ops.fleet_run_report(rows, "wp_fleet_db_optimise", dry_run, F.lit(started),
                                            F.current_timestamp(), [*FLEET_COUNT_COLUMNS, "db_optimised"])
        write_report(report, os.path.join(out_root, "reports", uuid.uuid4().hex))
    return rows


#: Core tables (after the site's prefix) whose size shrinks with the rows a cleanup removes.
CLEANED_TABLES = {"site_posts": "posts", "site_postmeta": "postmeta", "site_options": "options",
                  "site_actions": "actionscheduler_actions"}


def cleanup_report(tables: Mapping[str, DataFrame], components: DataFrame, as_of: datetime,
                   skip_plugins: bool = False) -> DataFrame:
    """Per site, before and after a full cleanup: database bytes, postmeta rows and active plugins.

    Sizes come from the production catalog. After the cleanup, emptied plugin
    log tables count as empty and each cleaned core table's size is scaled by
    the share of its rows kept, which is how the catalog will report it once
    the tables are rebuilt. Savings are never negative; sizes are also
    given readably (GB, MB or KB to two places, else bytes).
    """
    prof = ops.PROFILES["full"]
    missing = written_missing_parents(components.sparkSession, tables)
    labelled = ops.label_cleanup({t: tables[t] for t in CLEANUP_TABLES}, as_of, prof, missing=missing)
    kept = ops.kept_tables(labelled)
    shares = ops.sum_by_site(
        [tables[t].select("site", F.lit(1).alias(f"{t}_n")) for t in CLEANED_TABLES]
        + [kept[t].select("site", F.lit(1).alias(f"{t}_k")) for t in CLEANED_TABLES],
        [f"{t}_{s}" for t in CLEANED_TABLES for s in ("n", "k")])
    catalog = catalog_ops.base_tables(tables["site_tables"], "production")
    truncated = ops.truncatable()
    size = catalog_ops.table_bytes()
    base = catalog.withColumn("_base", catalog_ops.base_name()).join(shares, "site", "left")
    factor = F.lit(1.0)
    for t, name in CLEANED_TABLES.items():
        frac = F.when(F.col(f"{t}_n") > 0, F.col(f"{t}_k") / F.col(f"{t}_n")).otherwise(F.lit(1.0))
        factor = F.when(F.col("_base") == name, frac).otherwise(factor)
    after = F.when(truncated, F.lit(0)).otherwise(F.round(size * factor)).cast("bigint")
    sizes = base.groupBy("site").agg(F.sum(size).cast("bigint").alias("db_bytes_before"),
                                     F.sum(after).cast("bigint").alias("db_bytes_after"))
    meta = shares.select("site", F.col("site_postmeta_n").alias("postmeta_before"),
                         F.col("site_postmeta_k").alias("postmeta_after"))
    plugins = comp_ops.plugins(components).groupBy("site").agg(
        F.count_if(F.col("status") == "active").cast("bigint").alias("active_plugins_before"))
    out = (sizes.join(meta, "site", "full").join(plugins, "site", "full")
           .join(active_plugins_after(components, skip_plugins), "site", "left"))
    saved = F.greatest(F.coalesce("db_bytes_before", F.lit(0)) - F.coalesce("db_bytes_after", F.lit(0)), F.lit(0))
    return out.select(
        "site", F.coalesce("db_bytes_before", F.lit(0)).cast("bigint").alias("db_bytes_before"),
        F.coalesce("db_bytes_after", F.lit(0)).cast("bigint").alias("db_bytes_after"),
        saved.cast("bigint").alias("bytes_saved"),
        human_bytes(F.coalesce("db_bytes_before", F.lit(0))).alias("size_before"),
        human_bytes(F.coalesce("db_bytes_after", F.lit(0))).alias("size_after"),
        human_bytes(saved).alias("size_saved"),
        F.coalesce("postmeta_before", F.lit(0)).cast("bigint").alias("postmeta_before"),
        F.coalesce("postmeta_after", F.lit(0)).cast("bigint").alias("postmeta_after"),
        F.coalesce("active_plugins_before", F.lit(0)).cast("bigint").alias("active_plugins_before"),
        F.coalesce("active_plugins_after", F.lit(0)).cast("bigint").alias("active_plugins_after"))
