"""Upload manifest jobs: selections, sync plans and storage reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sitelake.jobs import as_datetime
from sitelake.operators import files as ops
from sitelake.sources.tables import read_table


def _manifest(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "upload_files")


def select_files(spark: SparkSession, root: str, window: str = "all", as_of: datetime | str | None = None,
                 excludes: Sequence[str] = ops.DEFAULT_EXCLUDES, include: Sequence[str] = (),
                 env: str = "production") -> DataFrame:
    """Upload files of one environment by time window, exclude globs and include prefixes."""
    return ops.select_files(_manifest(spark, root), as_datetime(as_of), window, excludes, include, env)


def sync_plan(spark: SparkSession, root: str, source_env: str = "production", target_env: str = "local") -> DataFrame:
    """Source files marked new, changed or same against the target environment."""
    return ops.sync_plan(_manifest(spark, root), source_env, target_env)


def upload_pull_plan(spark: SparkSession, root: str, window: str = "all", as_of: datetime | str | None = None,
                     excludes: Sequence[str] = ops.DEFAULT_EXCLUDES) -> DataFrame:
    """Production files to copy to local (new or changed), after window and excludes."""
    return ops.transfer_plan(_manifest(spark, root), as_datetime(as_of), "production", "local", window, excludes)


def upload_push_plan(spark: SparkSession, root: str, target_env: str = "staging") -> DataFrame:
    """Local files to copy to staging (new or changed), with no excludes."""
    return ops.transfer_plan(_manifest(spark, root), as_datetime(None), "local", target_env, "all", ())


def target_only_files(spark: SparkSession, root: str) -> DataFrame:
    """Staging and local files with no production counterpart."""
    return ops.target_only_files(_manifest(spark, root))


def directory_sizes(spark: SparkSession, root: str, depth: int = 1) -> DataFrame:
    """Bytes and files per top-level entry of each site's upload folder."""
    return ops.directory_sizes(_manifest(spark, root), depth)


def upload_month_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Files, bytes and newest mtime per year-month upload folder."""
    return ops.upload_month_sizes(_manifest(spark, root))


def upload_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile upload size per site and environment."""
    return ops.upload_size_quantiles(_manifest(spark, root))
