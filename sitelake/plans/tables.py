"""Dropping tables from site databases, after a backup of their rows."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelake.operators import catalog as ops
from sitelake.sources.snapshots import Snapshot, read_written, write_snapshot

#: What names one table of one site database.
TABLE_KEY = ("site", "env", "table_name")

#: The database tables that hold the rows of the site tables, after a site's prefix.
DATA_TABLES = {"posts": "site_posts", "postmeta": "site_postmeta", "options": "site_options", "users": "site_users",
               "actionscheduler_actions": "site_actions"}


class BackupFailed(RuntimeError):
    """A backup does not hold all rows, so nothing was dropped."""


def rows_per_site(tables: Mapping[str, DataFrame], alias: str) -> DataFrame:
    """Rows per table (``data``, its logical name) and site."""
    return reduce(DataFrame.unionByName, [df.groupBy("site").agg(F.count("*").alias(alias)).select(F.lit(t).alias("data"), "site", alias)
                                          for t, df in tables.items()])


def back_up(spark: SparkSession, tables: Mapping[str, DataFrame], as_of: datetime, out_root: str) -> Snapshot:
    """Write all rows of ``tables`` to a snapshot and count them there, per table and site.

    Raises :class:`BackupFailed` if any is missing.
    """
    backup = write_snapshot(tables, os.path.join(out_root, "before_drop"), "backup", as_of)
    written = rows_per_site({t: backup.read(spark, t) for t in tables}, "written")
    same = (F.col("before.data") == F.col("after.data")) & F.col("before.site").eqNullSafe(F.col("after.site"))
    wrong = (rows_per_site(tables, "rows").alias("before").join(written.alias("after"), same, "full")
             .filter(~F.col("rows").eqNullSafe(F.col("written")))
             .select(F.coalesce("before.data", "after.data").alias("table"), F.coalesce("before.site", "after.site").alias("site"), "rows", "written")
             .limit(5).collect())
    if wrong:
        raise BackupFailed("rows differ between tables and backup: " + ", ".join(str(r.asDict()) for r in wrong))
    return backup


def drop_tables_with_backup(spark: SparkSession, catalog: DataFrame, tables: Mapping[str, DataFrame], as_of: datetime, out_root: str,
                            selection: str | Sequence[int], force: bool = False) -> DataFrame:
    """Drop the selected production tables of every site, after backing up the rows of its whole database.

    One row per table that holds rows of ``tables``: how many there were, how
    many the backup has, whether it was dropped, and how many are left.
    Dropped tables are missing from the snapshot ``after_drop``, which is
    written from the backup; how many tables were dropped, or failed to be,
    stands in ``reports/drop_outcome``. A failed backup drops nothing.
    """
    backup = back_up(spark, tables, as_of, out_root)
    outcome = apply_table_drops(spark, catalog, as_of, out_root, selection, force)
    outcome.write.parquet(os.path.join(out_root, "reports", "drop_outcome"))
    suffix = F.expr("substring(table_name, length(db_prefix) + 1)")
    held = F.element_at(F.create_map(*(F.lit(x) for pair in DATA_TABLES.items() for x in pair)), suffix)
    data = (ops.base_tables(catalog, "production").filter(F.col("table_name").startswith(F.col("db_prefix")))
            .select("site", "table_name", held.alias("data")).filter("data IS NOT NULL").distinct())
    chosen = ops.table_cleanup_run(catalog, selection, force).filter("selected").select("site", "table_name", F.lit(True).alias("dropped")).distinct()
    marked = data.join(chosen, ["site", "table_name"], "left").withColumn("dropped", F.coalesce("dropped", F.lit(False)))
    gone = marked.filter("dropped").select("site", "data").distinct()
    kept = {t: backup.read(spark, t).join(gone.filter(F.col("data") == t).select("site"), "site", "left_anti").select(*df.columns)
            for t, df in tables.items()}
    after = write_snapshot(kept, os.path.join(out_root, "after_drop"), "data", as_of)
    report = marked
    for side, snapshot in (("rows_backed_up", backup), ("rows_after", after)):
        report = report.join(rows_per_site({t: snapshot.read(spark, t) for t in tables}, side), ["data", "site"], "left")
    report = report.join(rows_per_site(tables, "rows_before"), ["data", "site"], "left")
    return report.fillna(0).select(F.lit(force).alias("force"), "site", "table_name", "rows_before", "rows_backed_up", "dropped", "rows_after")


def apply_table_drops(spark: SparkSession, catalog: DataFrame, as_of: datetime, out_root: str,
                      selection: str | Sequence[int] = "all-safe", force: bool = False,
                      env: str = "production") -> DataFrame:
    """Drop the selected tables: snapshot the catalog first, then write the next catalog without them.

    Returns per site the tables dropped and failed. Dropping is omitting a
    table from the next snapshot, so it cannot fail part-way for one table;
    a failed write leaves the previous snapshot as the current one.
    """
    plan = ops.table_cleanup_run(catalog, selection, force, env)
    before = write_snapshot({"site_tables": catalog}, os.path.join(out_root, "before_drop"), "catalog", as_of)
    current = before.read(spark, "site_tables")
    chosen = plan.filter(F.col("selected")).select("site", "table_name", F.lit(env).alias("env"))
    after = current.join(chosen, _same_table(current, chosen), "left_anti")
    snap = write_snapshot({"site_tables": after}, os.path.join(out_root, "after_drop"), "catalog", as_of)
    remaining = (read_written(spark, snap.paths["site_tables"], catalog.schema)
                 .filter(F.col("env") == env).select(*TABLE_KEY))
    # One grouping of the selection with what the new snapshot still lists: a NULL site meets its own
    # rows, and a table listed twice in the catalog counts once.
    tagged = (chosen.select(*TABLE_KEY, F.lit(True).alias("_chosen"), F.lit(False).alias("_left"))
              .unionByName(remaining.select(*TABLE_KEY, F.lit(False).alias("_chosen"), F.lit(True).alias("_left"))))
    per_table = (tagged.groupBy(*TABLE_KEY).agg(F.max("_chosen").alias("_chosen"), F.max("_left").alias("_left"))
                 .filter(F.col("_chosen")))
    return per_table.groupBy("site").agg(F.count_if(~F.col("_left")).cast("bigint").alias("dropped"),
                                         F.count_if(F.col("_left")).cast("bigint").alias("failed"))


def _same_table(left: DataFrame, right: DataFrame) -> list:
    """Null-safe equality of (site, env, table_name), so a NULL site still matches its own rows."""
    return [left[c].eqNullSafe(right[c]) for c in TABLE_KEY]
