"""Streaming jobs: a stop and restart neither loses nor repeats rows."""

import os
import shutil
import tempfile
from collections import Counter
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from sitelake.functions.exprs import utc_hour_start
from sitelake.operators import cdn
from sitelake.schemas import SCHEMAS
from sitelake.streaming import requests as st


def split_deliveries(src: str, parts: int) -> str:
    """The table's rows, in arrival order, spread over several delivery files (a made-up arrival pattern)."""
    out = tempfile.mkdtemp(prefix="deliveries-")
    table = pq.read_table(src)
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(out, f"part-{i:03d}.parquet"))
        os.utime(os.path.join(out, f"part-{i:03d}.parquet"), (1_000_000 + i, 1_000_000 + i))
    return out


def test_ingest_restart_keeps_each_request_once(spark, data_dir):
    src = os.path.join(data_dir, "odd", "edge_requests.parquet")
    delivered = split_deliveries(src, 4)
    landing = tempfile.mkdtemp(prefix="landing-")
    files = sorted(os.listdir(delivered))
    work = tempfile.mkdtemp(prefix="ingest-")
    sink, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    for name in files[:2]:
        shutil.copy2(os.path.join(delivered, name), landing)
    partial = st.ingest_edge_requests(spark, landing, sink, ckpt, max_files_per_trigger=1).count()
    for name in files[2:]:
        shutil.copy2(os.path.join(delivered, name), landing)
    result = st.ingest_edge_requests(spark, landing, sink, ckpt, max_files_per_trigger=1)
    raw = spark.read.parquet(src)
    assert 0 < partial < result.count()
    assert result.count() == raw.select("request_id").distinct().count()
    assert result.groupBy("request_id").count().filter(F.col("count") > 1).count() == 0
    expected = st.clean_requests(cdn.distinct_requests(raw, *raw.columns))
    assert expected.exceptAll(result.select(*expected.columns)).count() == 0
    written = [os.path.join(d, f) for d, _, fs in os.walk(sink) for f in fs if f.endswith(".parquet")]
    assert written
    for path in written:
        ids = pq.read_table(path, columns=["request_id"]).column("request_id").to_pylist()
        assert ids == sorted(ids), path


def test_hourly_counts_after_restart_equal_a_batch_count(spark, data_dir):
    src = os.path.join(data_dir, "odd", "edge_requests.parquet")
    delivered = split_deliveries(src, 3)
    landing = tempfile.mkdtemp(prefix="landing-")
    files = sorted(os.listdir(delivered))
    work = tempfile.mkdtemp(prefix="hourly-")
    sink, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    shutil.copy2(os.path.join(delivered, files[0]), landing)
    st.stream_cache_status_counts(spark, landing, sink, ckpt, max_files_per_trigger=1).count()
    for name in files[1:]:
        shutil.copy2(os.path.join(delivered, name), landing)
    got = st.stream_cache_status_counts(spark, landing, sink, ckpt, max_files_per_trigger=1)
    raw = cdn.distinct_requests(spark.read.parquet(src), "zone", "ts", "bytes", "headers")
    want = raw.groupBy("zone", utc_hour_start("ts").alias("window_start"),
                       cdn.cache_status(F.col("headers")).alias("cache_status")).agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("bytes"))
    late = st.late_requests(spark, sink)
    late_counts = late.groupBy("zone", utc_hour_start("ts").alias("window_start"),
                               cdn.cache_status(F.col("headers")).alias("cache_status")).agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("bytes"))
    assert late.select("request_id").distinct().count() == late.count()
    total = got.unionByName(late_counts).groupBy("zone", "window_start", "cache_status").agg(
        F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"))
    assert total.exceptAll(want).count() == 0 and want.exceptAll(total).count() == 0


def test_a_replayed_batch_writes_the_same_rows(spark, data_dir):
    raw = spark.read.parquet(os.path.join(data_dir, "odd", "edge_requests.parquet"))
    work = tempfile.mkdtemp(prefix="replay-")
    process = st._hourly_batch(work)
    process(raw.limit(3000), 0)
    process(raw, 1)
    first = st.hourly_counts(spark, work).collect()
    process(raw, 1)
    again = st.hourly_counts(spark, work).collect()
    assert Counter(map(tuple, first)) == Counter(map(tuple, again))
    distinct = raw.select("request_id").distinct().count()
    assert st.hourly_counts(spark, work).agg(F.sum("requests")).first()[0] + \
        st.late_requests(spark, work).count() == distinct


def test_failed_action_counts_from_the_queue_stream(spark, data_dir):
    src = os.path.join(data_dir, "odd", "site_actions.parquet")
    work = tempfile.mkdtemp(prefix="failed-")
    got = st.stream_failed_actions(spark, split_deliveries(src, 2), os.path.join(work, "o"), os.path.join(work, "c"),
                                   max_files_per_trigger=1)
    raw = spark.read.parquet(src).filter((F.lower("status") == "failed") & F.col("last_attempt_gmt").isNotNull())
    want = raw.groupBy("site", F.to_date("last_attempt_gmt").alias("day"), "hook").agg(
        F.count(F.lit(1)).alias("failed"), F.max("last_attempt_gmt").alias("last_failure"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_a_request_without_timestamp_is_kept_once_across_batches(spark, data_dir):
    table = pq.read_table(os.path.join(data_dir, "odd", "edge_requests.parquet")).slice(0, 20)
    # Made-up delivery: the first request loses its timestamp and arrives again in a later file.
    ts = table.column("ts").to_pylist()
    ts[0] = None
    table = table.set_column(table.schema.get_field_index("ts"), "ts",
                             pa.array(ts, type=table.schema.field("ts").type))
    landing = tempfile.mkdtemp(prefix="landing-")
    for i, part in enumerate((table.slice(0, 10), table.slice(0, 1), table.slice(10, 10))):
        path = os.path.join(landing, f"part-{i:03d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    work = tempfile.mkdtemp(prefix="ingest-")
    result = st.ingest_edge_requests(spark, landing, os.path.join(work, "table"), os.path.join(work, "ckpt"),
                                     max_files_per_trigger=1)
    first = table.column("request_id")[0].as_py()
    assert result.filter(F.col("request_id") == first).count() == 1
    assert result.count() == len(set(table.column("request_id").to_pylist()))


def test_lateness_is_judged_row_by_row_in_order_of_arrival(spark):
    # Made-up requests: hours of the request and of its arrival, in one batch and then in two.
    rows = [(1, 100, 100), (2, 28, 101), (3, 27, 102), (4, 200, 103), (5, 127, 104), (6, 128, 105), (7, 10, 99), (5, 127, 106), (8, 127, 103)]
    start = datetime(2024, 1, 1)
    made = [(k, "z", start + timedelta(hours=ts), start + timedelta(hours=at), "GET", "u", None, 200, 1, "v", "", None) for k, ts, at in rows]
    whole = spark.createDataFrame(made, SCHEMAS["edge_requests"])
    for cut in (0, 102):
        work = tempfile.mkdtemp(prefix="late-")
        process = st._hourly_batch(work)
        border = start + timedelta(hours=cut)
        process(whole.filter(F.col("received_at") < border), 0)
        process(whole.filter(F.col("received_at") >= border), 1)
        assert sorted(r.request_id for r in st.late_requests(spark, work).collect()) == [3, 5, 8]
        assert st.hourly_counts(spark, work).agg(F.sum("requests")).first()[0] == 5
