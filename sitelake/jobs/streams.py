"""Streaming jobs, run over everything delivered so far (trigger available-now).

Sinks and checkpoints go under ``out``, or a fresh folder under the
session's ``spark.checkpoint.dir``; rerunning with the same ``out`` resumes
from the checkpoint without losing or repeating rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sitelake.session import new_run_dir
from sitelake.sources.tables import table_path
from sitelake.streaming import requests as st


def _dirs(spark: SparkSession, out: str | None, kind: str) -> tuple[str, str]:
    out = out or new_run_dir(spark, kind)
    return os.path.join(out, "table"), os.path.join(out, "checkpoint")


def ingest_edge_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the request log into a clean table, one row per request, partitioned by day."""
    sink, ckpt = _dirs(spark, out, "ingest_edge_requests")
    return st.ingest_edge_requests(spark, table_path(root, "edge_requests", spark), sink, ckpt).select(
        "request_id", "zone", "ts", "day", "method", "url", "status", "bytes", "visitor", "cache_status", "probe")


def stream_cache_status_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Hourly cache status counts per zone from the request stream, tolerating late arrivals."""
    sink, ckpt = _dirs(spark, out, "stream_cache_status_counts")
    return st.stream_cache_status_counts(spark, table_path(root, "edge_requests", spark), sink, ckpt)


def stream_failed_actions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Daily failed-job counts per site and hook from the job queue stream."""
    sink, ckpt = _dirs(spark, out, "stream_failed_actions")
    return st.stream_failed_actions(spark, table_path(root, "site_actions", spark), sink, ckpt)


def stream_request_rules(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each arriving request classified by the cache rules, appended to a day-partitioned table."""
    sink, ckpt = _dirs(spark, out, "stream_request_rules")
    return st.stream_request_rules(spark, table_path(root, "edge_requests", spark), sink, ckpt)
