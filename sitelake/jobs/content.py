"""Post content and meta key jobs, and raw reads of site tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sitelake.operators import content as ops
from sitelake.sources.tables import read_site_tables as _read_site_tables
from sitelake.sources.tables import read_table


def extract_video_ids(spark: SparkSession, root: str, player_prefix: str = ops.VIDEO_PLAYER_PREFIX,
                      watch_base: str = ops.VIDEO_WATCH_BASE) -> DataFrame:
    """Distinct embedded video ids per post with watch URLs."""
    return ops.extract_video_ids(read_table(spark, root, "site_posts"), player_prefix, watch_base)


def frequent_meta_keys(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Fleet-wide meta keys holding at least 1% of postmeta rows."""
    return ops.frequent_meta_keys(read_table(spark, root, "site_postmeta"), min_share)


def read_site_tables(spark: SparkSession, root: str, table: str = "postmeta",
                     sites: Sequence[str] | None = None) -> DataFrame:
    """One logical site table for a set of sites (all by default), rows unchanged."""
    return _read_site_tables(spark, root, table, sites)
