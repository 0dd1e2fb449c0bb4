"""Reading landed tables with their declared schemas."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelake.schemas import SCHEMAS
from sitelake.sources.snapshots import exists


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def table_path(root: str, name: str, spark: SparkSession | None = None) -> str:
    """Location of table ``name`` under a root: ``<name>.parquet`` if present, else the folder ``<name>``.

    With a session the check goes through the cluster's file system, so
    roots on HDFS or object stores work too.
    """
    single = os.path.join(root, f"{name}.parquet")
    found = exists(spark, single) if spark is not None else os.path.exists(single)
    return single if found else os.path.join(root, name)


def check_schema(df: DataFrame, name: str) -> None:
    """Raise :class:`SchemaMismatch` unless ``df`` has exactly the declared columns and types."""
    want = {f.name: f.dataType for f in SCHEMAS[name].fields}
    got = {f.name: f.dataType for f in df.schema.fields}
    missing = sorted(set(want) - set(got))
    wrong = sorted(c for c in want if c in got and got[c] != want[c])
    extra = sorted(set(got) - set(want))
    if missing or wrong or extra:
        detail = [f"{what} {names}" for what, names in (("missing", missing), ("undeclared", extra)) if names]
        detail += [f"{c}: stored {got[c].simpleString()}, declared {want[c].simpleString()}" for c in wrong]
        raise SchemaMismatch(f"{name}: " + "; ".join(detail))


def read_table(spark: SparkSession, root: str, name: str, *, strict: bool = False) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema.

    With ``strict`` the stored schema is compared with the declared one
    first and any difference fails the read.
    """
    path = table_path(root, name, spark)
    if strict:
        check_schema(spark.read.parquet(path), name)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Zero rows with the declared schema of ``name``."""
    return spark.createDataFrame([], SCHEMAS[name])


def load_tables(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Read several tables at once, keyed by name."""
    return {n: read_table(spark, root, n) for n in names}


def read_site_tables(spark: SparkSession, root: str, table: str, sites: Iterable[str] | None = None,
                     *, optional: bool = True) -> DataFrame:
    """One logical site table (``postmeta`` or ``site_postmeta``) for a set of sites.

    Rows are returned unchanged, repeated rows included. ``sites=None``
    reads every site; a site with no rows contributes none. A missing
    optional table reads as zero rows of its declared schema.
    """
    name = table if table in SCHEMAS else f"site_{table}"
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {table!r}")
    path = table_path(root, name, spark)
    if not exists(spark, path):
        if not optional:
            raise FileNotFoundError(path)
        df = empty_table(spark, name)
    else:
        df = read_table(spark, root, name)
    if sites is not None:
        df = df.filter(F.col("site").isin(list(sites)))
    return df
