"""Snapshots of site tables: write, publish, restore, compact, merge and land.

Spark's built-in Parquet tables cannot update rows in place, so every
change is written as a new snapshot folder and then *published*: the
table's catalog view is atomically replaced to read the new folder. A
failed or partial write never touches what readers see, and no job ever
writes over a folder it reads.
"""

from __future__ import annotations

import logging
import os
import uuid
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitelake.functions.sites import restrict_to_sites
from sitelake.schemas import SCHEMAS
from sitelake.session import ensure_checkpoint_dir

#: Target file size of a compacted table when the caller asks for one; otherwise the
#: session's adaptive advisory partition size decides.
TARGET_FILE_BYTES = 128 * 1024 * 1024


@contextmanager
def session_conf(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Set session settings for the duration of a block, restoring the previous values."""
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


@contextmanager
def file_size(spark: SparkSession, target_bytes: int | None) -> Iterator[None]:
    """Aim written files at ``target_bytes`` (through the adaptive advisory size), if given."""
    if target_bytes is None:
        yield
        return
    with session_conf(spark, {"spark.sql.adaptive.enabled": "true",
                              "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes)}):
        yield


def snapshot_label(label: str, as_of: datetime) -> str:
    return f"{label}/{as_of:%Y%m%dT%H%M%SZ}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system holding it (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file on the file system holding it."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.exists(jpath) and system.getFileStatus(jpath).isFile()


def _write(df: DataFrame, path: str, partition_by: tuple[str, ...] = ("site",), sort_by: tuple[str, ...] = ()) -> int:
    out = df.hint("rebalance", *partition_by) if partition_by else df
    return _write_as_dealt(out, path, partition_by, sort_by)


def _write_as_dealt(out: DataFrame, path: str, partition_by: tuple[str, ...], sort_by: tuple[str, ...]) -> int:
    """Write each task's rows as they are dealt out, and return how many there are."""
    if sort_by:
        out = out.sortWithinPartitions(*partition_by, *sort_by)
    seen = Observation(f"rows_written_{uuid.uuid4().hex[:8]}")
    writer = out.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(seen.get.get("rows", 0) or 0)


def write_counted(df: DataFrame, path: str, partition_by: tuple[str, ...] = ("site",),
                  target_bytes: int | None = None, sort_by: tuple[str, ...] = ()) -> int:
    """Write ``df`` as Parquet under a new ``path``, partitioned by site; return the rows written.

    The rebalance lets adaptive execution split a hot site into several
    tasks and merge small sites, so each site folder gets a few large
    files. The row count is observed during the write, not re-read.
    Writing over an existing path is an error.
    """
    with file_size(df.sparkSession, target_bytes):
        return _write(df, path, partition_by, sort_by)


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ("site",),
                target_bytes: int | None = None, sort_by: tuple[str, ...] = ()) -> str:
    """As :func:`write_counted`, returning the path."""
    write_counted(df, path, partition_by, target_bytes, sort_by)
    return path


def write_concurrently(outputs: Mapping[str, tuple[DataFrame, str, tuple[str, ...]]]) -> dict[str, int]:
    """Write several (DataFrame, path, partition columns) outputs as concurrent Spark jobs; rows per output.

    Independent small writes then share the executors instead of queueing.
    """
    if not outputs:
        return {}
    with ThreadPoolExecutor(max_workers=min(8, len(outputs))) as pool:
        futures = {k: pool.submit(_write, df, path, parts) for k, (df, path, parts) in outputs.items()}
        return {k: f.result() for k, f in futures.items()}


def read_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a snapshot folder with a known schema, columns in schema order (an empty snapshot reads as
    zero rows; partition columns would otherwise come last)."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def table_schema(name: str, df: DataFrame) -> T.StructType:
    return SCHEMAS.get(name, df.schema)


@dataclass
class Snapshot:
    """Folders of one snapshot and the rows written to each, by table name."""

    root: str
    paths: dict[str, str]
    rows: dict[str, int] = field(default_factory=dict)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return read_written(spark, self.paths[name], SCHEMAS[name])


def table_output(name: str, df: DataFrame, path: str, site_folders: bool = False) -> tuple[DataFrame, str, tuple[str, ...]]:
    """Where a table goes, for :func:`write_concurrently`.

    Its rows are sorted by site, so that Parquet statistics find those of one
    site. How many files there are follows from the table's size; with
    ``site_folders`` each site has its own, which takes a reader longer to
    list the more sites there are.
    """
    out = df.select(*table_schema(name, df).fieldNames())
    return (out, path, ("site",)) if site_folders else (out.hint("rebalance", "site").sortWithinPartitions("site"), path, ())


def snapshot_outputs(tables: Mapping[str, DataFrame], root: str, label: str, as_of: datetime,
                     site_folders: bool = False) -> tuple[str, dict[str, tuple[DataFrame, str, tuple[str, ...]]]]:
    """Where each table of a snapshot goes, for :func:`write_concurrently`."""
    base = os.path.join(root, snapshot_label(label, as_of))
    return base, {name: table_output(name, df, os.path.join(base, name), site_folders) for name, df in tables.items()}


def write_snapshot(tables: Mapping[str, DataFrame], root: str, label: str, as_of: datetime,
                   target_bytes: int | None = None, site_folders: bool = False) -> Snapshot:
    """Write every table under ``root/label/<as_of>/<table>``, sorted or partitioned by site, as concurrent jobs.

    A snapshot is never written over: an existing folder fails the write.
    """
    base, outputs = snapshot_outputs(tables, root, label, as_of, site_folders)
    if not outputs:
        return Snapshot(base, {}, {})
    spark = next(iter(outputs.values()))[0].sparkSession
    with file_size(spark, target_bytes):
        rows = write_concurrently(outputs)
    return Snapshot(base, {k: v[1] for k, v in outputs.items()}, rows)


def snapshot_counts(spark: SparkSession, snap: Snapshot) -> DataFrame:
    """Rows per (table_name, site) as written in the snapshot."""
    parts = [snap.read(spark, name).groupBy("site").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
             .select(F.lit(name).alias("table_name"), "site", "rows") for name in snap.paths]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def snapshot_tables(spark: SparkSession, tables: Mapping[str, DataFrame], root: str, label: str,
                    as_of: datetime) -> DataFrame:
    """Export tables to a labelled, timestamped snapshot, partitioned by site; return rows per table and site as written."""
    return snapshot_counts(spark, write_snapshot(tables, root, label, as_of, site_folders=True))


# --- publishing -------------------------------------------------------------------------


def view_name(table: str, env: str | None = None) -> str:
    return f"`{env}_{table}`" if env else f"`{table}`"


def publish(spark: SparkSession, table: str, path: str, env: str | None = None) -> None:
    """Point the catalog view of ``table`` at the snapshot folder ``path`` (one atomic catalog change)."""
    spark.sql(f"CREATE OR REPLACE VIEW {view_name(table, env)} AS SELECT * FROM parquet.`{path}`")


def current(spark: SparkSession, table: str, env: str | None = None) -> DataFrame | None:
    """The published contents of ``table``, or None if it was never published."""
    name = view_name(table, env).strip("`")
    if not spark.catalog.tableExists(name):
        return None
    return spark.table(view_name(table, env))


@dataclass
class Restored:
    table_name: str
    restored: bool
    rows_after: int


def restore_table(spark: SparkSession, table: str, snapshot_path: str, work_root: str,
                  env: str | None = None) -> Restored:
    """Replace a published table with a snapshot, unless the snapshot is unreadable or empty.

    The snapshot is copied to a new folder first and its row count checked
    against the copy; only then is the view repointed. The folder the
    target currently reads is never written.
    """
    try:
        snap = read_written(spark, snapshot_path, SCHEMAS[table]) if table in SCHEMAS else spark.read.parquet(
            snapshot_path)
        n = snap.count()
    except Exception as error:
        logging.getLogger(__name__).warning("%s stays as it is, its snapshot %s cannot be read: %s", table, snapshot_path, error)
        n = 0
    if n > 0:
        dest = os.path.join(work_root, "restored", table, uuid.uuid4().hex)
        copied = write_counted(snap, dest)
        if copied == n:
            publish(spark, table, dest, env)
            return Restored(table, True, copied)
    old = current(spark, table, env)
    return Restored(table, False, 0 if old is None else old.count())


def restore_tables(spark: SparkSession, snapshot: Mapping[str, str], work_root: str,
                   env: str | None = None) -> DataFrame:
    """Restore each table of a snapshot; one row per table: whether it was restored and its rows after."""
    results = [restore_table(spark, t, p, work_root, env) for t, p in snapshot.items()]
    return spark.createDataFrame([(r.table_name, r.restored, r.rows_after) for r in results],
                                 "table_name string, restored boolean, rows_after bigint")


# --- compaction, merge and landing ---------------------------------------------------------


#: Columns rows are sorted by inside each compacted site folder, so Parquet statistics can skip
#: row groups when a job looks rows up by these keys.
SORT_KEYS = {
    "site_posts": ("ID",), "site_postmeta": ("post_id", "meta_id"), "site_options": ("option_name",),
    "site_actions": ("action_id",), "site_users": ("ID",), "upload_files": ("env", "path"),
}


def deal_into_files(df: DataFrame, sizes: DataFrame, target_bytes: int) -> DataFrame:
    """``df`` dealt out so that each site's rows fill files of ``target_bytes`` or somewhat more, a small site one file.

    ``sizes`` has each site's ``text_bytes``. The plan's estimate of the
    stored size, which for tables in files is that of the files, tells how
    many stored bytes these make. Rows of a site are spread by a hash of
    their values, so exact copies of a row stay together.
    """
    stored = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    share = stored / max(sizes.agg(F.sum("text_bytes")).first()[0] or 0, 1)
    files = sizes.select(F.col("site").alias("_site"),
                         F.greatest(F.floor(F.col("text_bytes") * share / target_bytes), F.lit(1)).alias("_files"))
    return (df.join(files, F.col("site").eqNullSafe(F.col("_site")))
            .withColumn("_file", F.pmod(F.xxhash64(*df.columns), "_files"))
            .repartition("site", "_file").select(*df.columns))


def compact_tables(spark: SparkSession, tables: Mapping[str, DataFrame], root: str,
                   target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite tables into a new snapshot of fewer, larger files per site, sorted by each table's
    lookup key; rows are unchanged. Returns rows before and after per table.
    """
    out = []
    text_bytes = lambda df: F.octet_length(F.concat_ws(" ", *(F.col(c).cast("string") for c in df.columns)))
    for name, df in tables.items():
        ensure_checkpoint_dir(df.sparkSession)
        sizes = df.groupBy("site").agg(F.count("*").alias("rows"), F.sum(text_bytes(df)).alias("text_bytes")).checkpoint()
        before = sizes.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
        path = os.path.join(root, name, uuid.uuid4().hex)
        with file_size(df.sparkSession, target_bytes):
            _write_as_dealt(deal_into_files(df, sizes, target_bytes), path, ("site",), SORT_KEYS.get(name, ()))
        after = read_written(spark, path, df.schema).count()
        out.append((name, before, after))
    return spark.createDataFrame(out, "table_name string, rows_before bigint, rows_after bigint")


def merge_sites(lake: DataFrame, export: DataFrame) -> DataFrame:
    """The lake table with every exported site's rows replaced wholesale by the export.

    Sites missing from the export keep their rows. The exported site list
    is applied as a partition-pruning filter, not a join on ``site``.
    """
    others = restrict_to_sites(lake, export.select("site"), keep=False)
    return others.unionByName(export.select(*lake.columns))


def merge_site_snapshot(spark: SparkSession, lake: DataFrame, export: DataFrame, table: str, root: str,
                        env: str | None = None) -> DataFrame:
    """Write the merged table as a new snapshot, publish it once complete and return it."""
    path = write_table(merge_sites(lake, export), os.path.join(root, table, uuid.uuid4().hex))
    publish(spark, table, path, env)
    return read_written(spark, path, lake.schema)


def land_table(spark: SparkSession, landing_root: str, lake_root: str, name: str,
               label: str) -> tuple[DataFrame, str, int | None]:
    """Land one raw table into the lake: declared schema checked, exact repeats removed, partitioned by site.

    Landing is idempotent: a complete landed folder for ``label`` is reused,
    and an incomplete one from a stopped run is left aside for a new one.
    Returns the raw table, the landed folder and the rows written (None when reused).
    """
    from sitelake.sources.tables import read_table

    raw = read_table(spark, landing_root, name, strict=True)
    path = first = os.path.join(lake_root, name, label)
    written, stopped = None, 0
    while exists(spark, path) and not exists(spark, os.path.join(path, "_SUCCESS")):
        stopped += 1
        path = f"{first}.{stopped}"
    if not exists(spark, path):
        written = write_counted(raw.distinct(), path, sort_by=SORT_KEYS.get(name, ()))
    return raw, path, written


def ingest_site_tables(spark: SparkSession, landing_root: str, lake_root: str, names: tuple[str, ...],
                       label: str) -> DataFrame:
    """Land each table (as concurrent jobs) and report rows in, exact repeats removed, rows out and sites."""
    def land(name: str) -> tuple:
        raw, path, written = land_table(spark, landing_root, lake_root, name, label)
        landed = read_written(spark, path, SCHEMAS[name])
        rows_out = written if written is not None else landed.count()
        sites = landed.select("site").distinct().count()
        rows_in = raw.count()
        publish(spark, name, path)
        return (name, rows_in, rows_in - rows_out, rows_out, sites)

    with ThreadPoolExecutor(max_workers=min(8, len(names))) as pool:
        rows = list(pool.map(land, names))
    return spark.createDataFrame(rows, "table_name string, rows_in bigint, duplicates_removed bigint, "
                                       "rows_out bigint, sites bigint")
