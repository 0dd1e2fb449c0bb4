"""Structured Streaming jobs over the CDN request log and the job queue.

Deliveries land as Parquet files and are read as a stream. Repeated
deliveries of a request are exact copies, possibly far apart and out of
order, so they are never dropped by a watermark (that would also drop
genuinely late requests). Instead every micro-batch is made distinct and
then anti-joined with the request ids that earlier batches already wrote
for the same days (copies share ``ts``, hence the day); the sink itself
is the dedupe state, read with partition pruning.

Each batch writes only its own ``batch_id`` partitions, with dynamic
partition overwrite, and ignores its own earlier attempts when it looks
for ids already written. A batch replayed after a failure therefore
reproduces the same output instead of adding to it, and together with
the stream checkpoint a restart neither loses nor repeats rows.
Aggregates are stored as per-batch partial sums and merged when read.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitelake.functions.exprs import utc_date, utc_hour_start
from sitelake.operators.cdn import RULE_COLUMNS, cache_status, with_cache_rules
from sitelake.schemas import SCHEMAS
from sitelake.sources.snapshots import exists, is_file

#: Requests whose ``ts`` is further behind the largest ``ts`` of earlier batches go to the late side output.
LATE_AFTER = timedelta(hours=72)
#: Folder value Spark writes for a NULL partition column.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def source_path(spark: SparkSession, path: str) -> str:
    """A landing folder as is; a single delivered file through a one-file glob (the file source
    needs a folder or a pattern)."""
    if is_file(spark, path):
        base = os.path.basename(path)
        return os.path.join(os.path.dirname(path), f"[{base[0]}]{base[1:]}")
    return path


def read_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table's deliveries as a stream with its declared schema, oldest files first."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_path(spark, path))


def clean_requests(requests: DataFrame) -> DataFrame:
    """The clean request table's columns: UTC day, upper-cased method and parsed cache status."""
    return requests.select("request_id", "zone", "ts", utc_date("ts").alias("day"), F.upper("method").alias("method"),
                           "url", "status", "bytes", "visitor", cache_status(F.col("headers")).alias("cache_status"),
                           "probe")


def _run(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    q = (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def _read_days(spark: SparkSession, path: str, schema: T.StructType, keys: BatchKeys) -> DataFrame:
    """Output partitioned by ``day``, restricted to the batch's days.

    Only those ``day=`` folders (and the NULL-day folder when the batch has
    rows without a timestamp) are listed, so a micro-batch's lookup of
    earlier output does not grow with the number of days the stream has
    written; ``basePath`` keeps ``day`` as a column.
    """
    names = [f"day={d.isoformat()}" for d in keys.days] + ([f"day={NULL_PARTITION}"] if keys.null_day else [])
    folders = [f for f in (os.path.join(path, n) for n in names) if exists(spark, f)]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*schema.fieldNames())


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])


@dataclass(frozen=True)
class BatchKeys:
    """What a micro-batch touches: its UTC days and its request id range."""

    days: list
    low: int | None
    high: int | None
    null_day: bool = False


def batch_keys(batch: DataFrame) -> BatchKeys:
    """The days and request id range of a raw batch, from one small aggregate."""
    row = batch.agg(F.array_sort(F.collect_set(utc_date("ts"))).alias("days"),
                    F.min("request_id").alias("low"), F.max("request_id").alias("high"),
                    (F.count_if(F.col("ts").isNull()) > 0).alias("null_day")).first()
    return BatchKeys(row["days"], row["low"], row["high"], bool(row["null_day"]))


def new_in_batch(batch: DataFrame, written: DataFrame, batch_id: int, keys: BatchKeys) -> DataFrame:
    """Rows of a (distinct) batch whose (request_id, day) no earlier batch has written.

    Earlier output is read only for the batch's days and id range; both
    filters reach the Parquet scan (partition pruning and row-group
    statistics).
    """
    in_days = F.col("day").isin(keys.days)
    earlier = written.filter((F.col("batch_id") < batch_id) & (in_days | F.col("day").isNull() if keys.null_day else in_days))
    if keys.low is not None:
        earlier = earlier.filter(F.col("request_id").between(keys.low, keys.high))
    # An anti join ignores repeats on its right side, so earlier ids are not made distinct first; day is
    # compared null-safe, so requests without a timestamp are matched too.
    earlier = earlier.select("request_id", "day")
    same = [batch["request_id"] == earlier["request_id"], batch["day"].eqNullSafe(earlier["day"])]
    return batch.join(earlier, same, "left_anti")


def _write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = (),
                 sort_by: tuple[str, ...] = ()) -> None:
    """Write one batch's rows, replacing only that batch's own partitions.

    Rows are rebalanced on the partition columns first, so each day gets a
    few files: small days are merged and a large day is split. Sorting each
    task's rows by ``sort_by`` keeps the Parquet min/max statistics narrow,
    so later id-range filters skip most row groups.
    """
    out = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
    out = out.hint("rebalance", *partition_by) if partition_by else out
    if sort_by:
        # The writer needs rows ordered by its partition columns; leading with them avoids a second sort.
        out = out.sortWithinPartitions(*partition_by, "batch_id", *sort_by)
    (out.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by, "batch_id").parquet(path))


CLEAN = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("zone", T.StringType()),
    T.StructField("ts", T.TimestampType()), T.StructField("day", T.DateType()),
    T.StructField("method", T.StringType()), T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()), T.StructField("bytes", T.LongType()),
    T.StructField("visitor", T.StringType()), T.StructField("cache_status", T.StringType()),
    T.StructField("probe", T.StringType())])


def ingest_edge_requests(spark: SparkSession, source: str, sink: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the request log into a clean table partitioned by request day; return that table.

    Every distinct request is kept once, however late or out of order.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        rows = clean_requests(batch).distinct()
        keys = batch_keys(batch)
        fresh = new_in_batch(rows, _read_days(batch.sparkSession, sink, _with_batch(CLEAN), keys), batch_id, keys)
        _write_batch(fresh, sink, batch_id, ("day",), ("request_id",))

    _run(read_stream(spark, source, "edge_requests", max_files_per_trigger), process, checkpoint)
    return _read(spark, sink, CLEAN)


RULED = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("zone", T.StringType()),
    T.StructField("ts", T.TimestampType()), T.StructField("matched_rules", T.ArrayType(T.IntegerType())),
    T.StructField("rule", T.IntegerType()), T.StructField("cache", T.BooleanType()),
    T.StructField("edge_ttl", T.IntegerType()), T.StructField("browser_ttl", T.IntegerType()),
    T.StructField("day", T.DateType())])


def stream_request_rules(spark: SparkSession, source: str, sink: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Classify each arriving request with the cache rules and append it, once, to a table partitioned by day."""
    def process(batch: DataFrame, batch_id: int) -> None:
        reqs = batch.select("request_id", "zone", "ts", "url", "cookie").distinct()
        ruled = with_cache_rules(reqs).select("request_id", "zone", "ts", *RULE_COLUMNS, utc_date("ts").alias("day"))
        keys = batch_keys(batch)
        fresh = new_in_batch(ruled, _read_days(batch.sparkSession, sink, _with_batch(RULED), keys), batch_id, keys)
        _write_batch(fresh, sink, batch_id, ("day",), ("request_id",))

    _run(read_stream(spark, source, "edge_requests", max_files_per_trigger), process, checkpoint)
    return _read(spark, sink, RULED).drop("day")


HOURLY = T.StructType([T.StructField("zone", T.StringType()), T.StructField("window_start", T.TimestampType()),
                       T.StructField("cache_status", T.StringType()), T.StructField("requests", T.LongType()),
                       T.StructField("bytes", T.LongType())])
SEEN = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("day", T.DateType())])
PROGRESS = T.StructType([T.StructField("max_ts", T.TimestampType())])


def latest_before(rows: DataFrame) -> DataFrame:
    """``rows`` with ``latest``: the largest ``ts`` of the rows that arrived before each one (by ``arrived``), NULL for the first.

    Rows are compared within the second of their arrival, and a small table
    with one row per second carries the maximum on, so no task sorts a whole
    batch.
    """
    second = F.date_trunc("second", "arrived")
    before = Window.orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy(second.alias("second")).agg(F.max("ts").alias("most"))
               .select("second", F.max("most").over(before).alias("carried")))
    inside = Window.partitionBy("second").orderBy("arrived", "request_id").rowsBetween(Window.unboundedPreceding, -1)
    both = rows.withColumn("second", second).withColumn("inside", F.max("ts").over(inside)).join(
        carried.withColumnRenamed("second", "_second"), F.col("second").eqNullSafe(F.col("_second")))
    return both.select(*rows.columns, F.greatest("inside", "carried").alias("latest"))


def _hourly_batch(root: str) -> Callable[[DataFrame, int], None]:
    seen_path, partial_path = os.path.join(root, "seen"), os.path.join(root, "partials")
    progress_path, late_path = os.path.join(root, "progress"), os.path.join(root, "late")

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrivals = batch.groupBy("request_id", "zone", "ts", "bytes", "headers").agg(F.min("received_at").alias("arrived"))
        rows = latest_before(arrivals).withColumn("day", utc_date("ts")).persist()
        keys = batch_keys(batch)
        seen = _read_days(spark, seen_path, _with_batch(SEEN), keys)
        fresh = new_in_batch(rows, seen, batch_id, keys).persist()
        earlier = _read(spark, progress_path, _with_batch(PROGRESS)).filter(F.col("batch_id") < batch_id)
        prev_max = earlier.agg(F.max("max_ts")).first()[0]
        latest = F.greatest("latest", F.lit(prev_max).cast("timestamp"))
        late = F.coalesce(F.col("ts") < latest - F.lit(LATE_AFTER), F.lit(False))
        _write_batch(fresh.filter(late).drop("day", "arrived", "latest"), late_path, batch_id)
        on_time = fresh.filter(~late).select("zone", "ts", "bytes", cache_status(F.col("headers")).alias("cache_status"))
        partial = on_time.groupBy("zone", utc_hour_start("ts").alias("window_start"), "cache_status").agg(
            F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("bytes"))
        _write_batch(partial, partial_path, batch_id)
        _write_batch(fresh.select("request_id", "day"), seen_path, batch_id, ("day",), ("request_id",))
        _write_batch(rows.agg(F.max("ts").alias("max_ts")), progress_path, batch_id)
        fresh.unpersist()
        rows.unpersist()
    return process


def stream_cache_status_counts(spark: SparkSession, source: str, sink: str, checkpoint: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly request counts and bytes per zone and cache status, from the request stream.

    A request counts once, unless its ``ts`` is more than 72 hours behind
    the largest ``ts`` that arrived before it, in this micro-batch or an
    earlier one; such requests go to the ``late`` side output under ``sink``.
    """
    _run(read_stream(spark, source, "edge_requests", max_files_per_trigger), _hourly_batch(sink), checkpoint)
    return hourly_counts(spark, sink)


def hourly_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The merged result of the per-batch partial hourly counts."""
    return (_read(spark, os.path.join(sink, "partials"), _with_batch(HOURLY))
            .groupBy("zone", "window_start", "cache_status")
            .agg(F.sum("requests").cast("bigint").alias("requests"), F.sum("bytes").cast("bigint").alias("bytes")))


def late_requests(spark: SparkSession, sink: str) -> DataFrame:
    """Requests set aside as later than 72 hours."""
    late = T.StructType([f for f in SCHEMAS["edge_requests"].fields
                         if f.name in ("request_id", "zone", "ts", "bytes", "headers")])
    return _read(spark, os.path.join(sink, "late"), _with_batch(late))


FAILED = T.StructType([T.StructField("site", T.StringType()), T.StructField("day", T.DateType()),
                       T.StructField("hook", T.StringType()), T.StructField("failed", T.LongType()),
                       T.StructField("last_failure", T.TimestampNTZType())])


def failed_action(c_status: Column, c_attempt: Column) -> Column:
    return (F.lower(c_status) == "failed") & c_attempt.isNotNull()


def stream_failed_actions(spark: SparkSession, source: str, sink: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily failed-job counts and latest failure per site and hook, from the job queue stream."""
    def process(batch: DataFrame, batch_id: int) -> None:
        failed = batch.filter(failed_action(F.col("status"), F.col("last_attempt_gmt")))
        partial = failed.groupBy("site", F.to_date("last_attempt_gmt").alias("day"), "hook").agg(
            F.count(F.lit(1)).alias("failed"), F.max("last_attempt_gmt").alias("last_failure"))
        _write_batch(partial, sink, batch_id)

    _run(read_stream(spark, source, "site_actions", max_files_per_trigger), process, checkpoint)
    return (_read(spark, sink, _with_batch(FAILED)).groupBy("site", "day", "hook")
            .agg(F.sum("failed").cast("bigint").alias("failed"), F.max("last_failure").alias("last_failure")))
