"""Reading site tables straight from the sites' databases over JDBC.

Each site keeps its tables under a name prefix (``wp_`` by default), in its
own database or a shared one. A logical table is the union of every site's
prefixed table with a ``site`` column. Because a union of thousands of
JDBC reads makes a very large plan, :func:`land_jdbc_table` lands sites in
batches to Parquet, one write per batch.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitelake.sources.snapshots import write_counted


@dataclass(frozen=True)
class SiteDatabase:
    """Where a site's tables live: a JDBC URL, the table name prefix and the identifier quote
    (a backtick for MySQL, a double quote for ANSI databases)."""

    url: str
    prefix: str = "wp_"
    quote: str = "`"

    def table(self, name: str) -> str:
        return f"{self.quote}{self.prefix}{name}{self.quote}"


@dataclass(frozen=True)
class Partitioning:
    """Split one site's table into parallel JDBC reads on a numeric column."""

    column: str
    lower: int
    upper: int
    partitions: int


def read_site_table(spark: SparkSession, site: str, db: SiteDatabase, table: str,
                    properties: Mapping[str, str] | None = None, split: Partitioning | None = None) -> DataFrame | None:
    """One site's prefixed table with a ``site`` column, or None if the table does not exist."""
    reader = spark.read.format("jdbc").option("url", db.url).option("dbtable", db.table(table))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if split is not None:
        reader = (reader.option("partitionColumn", split.column).option("lowerBound", split.lower)
                  .option("upperBound", split.upper).option("numPartitions", split.partitions))
    try:
        df = reader.load()
    except Exception as err:
        text = str(err).lower()
        if "does not exist" in text or "doesn't exist" in text or "not found" in text:
            return None
        raise
    return df.select(F.lit(site).alias("site"), *df.columns)


def as_declared(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The columns of ``schema`` by name, whatever the case, with its types; a missing one is NULL."""
    stored = {c.lower(): F.col(c) for c in df.columns}
    return df.select(*[stored.get(f.name.lower(), F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_site_tables_jdbc(spark: SparkSession, sites: Mapping[str, SiteDatabase], table: str, schema: T.StructType,
                          properties: Mapping[str, str] | None = None,
                          split: Partitioning | None = None) -> DataFrame:
    """The logical ``table`` of the given sites, columns cast to ``schema``; a missing table reads as no rows."""
    parts = []
    for site, db in sites.items():
        df = read_site_table(spark, site, db, table, properties, split)
        if df is None:
            continue
        parts.append(as_declared(df, schema))
    if not parts:
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, parts)


def land_jdbc_table(spark: SparkSession, sites: Mapping[str, SiteDatabase], table: str, schema: T.StructType,
                    out: str, batch_size: int = 200, properties: Mapping[str, str] | None = None,
                    split: Partitioning | None = None) -> dict[str, int]:
    """Land ``table`` of many sites to Parquet under ``out``, ``batch_size`` sites per write; rows per batch."""
    names = sorted(sites)
    written = {}
    for start in range(0, len(names), batch_size):
        batch = {s: sites[s] for s in names[start:start + batch_size]}
        path = os.path.join(out, f"batch={start // batch_size:05d}")
        written[path] = write_counted(read_site_tables_jdbc(spark, batch, table, schema, properties, split), path)
    return written
