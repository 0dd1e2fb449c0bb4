"""Table catalog jobs: sizes, ranks, safety classes and drop plans."""

from __future__ import annotations

import os
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from sitelake.jobs import as_datetime
from sitelake.operators import catalog as ops
from sitelake.plans import tables as plans
from sitelake.session import new_run_dir
from sitelake.sources.snapshots import write_table
from sitelake.sources.tables import load_tables, read_table


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "site_tables")


def _apply_drops(spark: SparkSession, root: str, as_of: datetime | str | None, out: str, selection: str | Sequence[int],
                 force: bool) -> DataFrame:
    """Drop the selected tables, after a backup of all rows of the site databases."""
    plans.back_up(spark, load_tables(spark, root, plans.DATA_TABLES.values()), as_datetime(as_of), out)
    return plans.apply_table_drops(spark, _catalog(spark, root), as_datetime(as_of), out, selection, force)


def drop_tables_with_backup(spark: SparkSession, root: str, selection: str | Sequence[int] = (1, 2, 3),
                            forces: Sequence[bool] = (False, True), as_of: datetime | str | None = None,
                            out: str | None = None) -> DataFrame:
    """Per table that holds site rows: rows before, backed up and left when the selection is dropped, without and with force."""
    out, data = out or new_run_dir(spark, "table_drops"), load_tables(spark, root, plans.DATA_TABLES.values())
    return reduce(DataFrame.unionByName, [
        plans.drop_tables_with_backup(spark, _catalog(spark, root), data, as_datetime(as_of), os.path.join(out, f"force={force}"), selection, force)
        for force in forces])


def table_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Per site and environment: each base table's size in MB, rows and engine, with the site total."""
    return ops.table_sizes(_catalog(spark, root))


def largest_tables(spark: SparkSession, root: str, k: int = 5, env: str = "production") -> DataFrame:
    """The k largest base tables per site."""
    return ops.largest_tables(_catalog(spark, root), k, env)


def classify_tables(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog table labelled DANGER, CAUTION or SAFE by name."""
    return ops.classify_tables(_catalog(spark, root))


def fleet_table_safety_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Fleet-wide size per unprefixed table name and safety class."""
    return ops.fleet_table_safety_sizes(_catalog(spark, root))


def table_cleanup_run(spark: SparkSession, root: str, selection: str | Sequence[int] = "all-safe",
                      force: bool = False, apply: bool = False, as_of: datetime | str | None = None,
                      out: str | None = None) -> DataFrame:
    """Production base tables ranked by size and labelled, with the drop selection marked.

    With ``apply`` all rows and the catalog are backed up and the selected tables are
    dropped from the next snapshot; the returned rows are the same.
    """
    catalog = _catalog(spark, root)
    if apply:
        outcome = _apply_drops(spark, root, as_of, out or new_run_dir(spark, "table_drops"), selection, force)
        outcome.write.format("noop").mode("overwrite").save()
    return ops.table_cleanup_run(catalog, selection, force)


def table_drop_outcome(spark: SparkSession, root: str, selection: str | Sequence[int] = "all-safe",
                       force: bool = False, as_of: datetime | str | None = None, out: str | None = None) -> DataFrame:
    """Per site: production tables dropped and failed when the drop selection is applied.

    All rows and the catalog are backed up first, the next snapshot is written without
    the selected tables, and each selected table is checked against what
    that snapshot still lists. Sites with nothing selected have no row.
    """
    target = out or new_run_dir(spark, "table_drops")
    return _apply_drops(spark, root, as_of, target, selection, force)


def plan_table_drops(spark: SparkSession, root: str, selection: str | Sequence[int] = "all-safe",
                     force: bool = False, apply: bool = False, as_of: datetime | str | None = None,
                     out: str | None = None) -> DataFrame:
    """Per site: drop candidates per safety class, planned drops and megabytes freed.

    Only plans by default; with ``apply`` all rows and the catalog are backed up first and
    the planned tables are dropped from the next snapshot (dropped and failed
    counts per site are written next to it).
    """
    catalog = _catalog(spark, root)
    if apply:
        target = out or new_run_dir(spark, "table_drops")
        outcome = _apply_drops(spark, root, as_of, target, selection, force)
        write_table(outcome, os.path.join(target, "reports", "drop_outcome"), partition_by=())
    return ops.plan_table_drops(catalog, selection, force)
