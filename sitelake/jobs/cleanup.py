"""Cleanup jobs: retention rules, dry-run counts and previews over every site."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sitelake.jobs import as_datetime
from sitelake.operators import cleanup as ops
from sitelake.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def fleet_cleanup_counts(spark: SparkSession, root: str, as_of: datetime | str | None = None) -> DataFrame:
    """Per site: expired transients, orphaned postmeta, stale auto-drafts and stale edit locks."""
    return ops.fleet_cleanup_counts(_t(spark, root, "site_options"), _t(spark, root, "site_postmeta"),
                                    _t(spark, root, "site_posts"), as_datetime(as_of))


def cleanup_preview(spark: SparkSession, root: str, as_of: datetime | str | None = None) -> DataFrame:
    """Per site dry-run counts of the single-site preview with its estimated bytes saved."""
    return ops.cleanup_preview(_t(spark, root, "site_options"), _t(spark, root, "site_postmeta"),
                               _t(spark, root, "site_posts"), _t(spark, root, "site_actions"),
                               _t(spark, root, "site_tables"), as_datetime(as_of))


def expired_transients(spark: SparkSession, root: str, as_of: datetime | str | None = None) -> DataFrame:
    """Expired transient timeout rows and the value rows deleted with them."""
    return ops.expired_transients(_t(spark, root, "site_options"), as_datetime(as_of))


def stale_auto_drafts(spark: SparkSession, root: str, as_of: datetime | str | None = None, days: int = 7) -> DataFrame:
    """Auto-draft posts older than ``days``."""
    return ops.stale_auto_drafts(_t(spark, root, "site_posts"), as_datetime(as_of), days)


def stale_edit_markers(spark: SparkSession, root: str, as_of: datetime | str | None = None,
                       keys: tuple[str, ...] = ops.EDIT_MARKER_KEYS, days: int = 7) -> DataFrame:
    """Edit-lock and last-editor rows older than the cutoff."""
    return ops.stale_edit_markers(_t(spark, root, "site_postmeta"), as_datetime(as_of), keys, days)


def orphaned_meta(spark: SparkSession, root: str) -> DataFrame:
    """Postmeta rows whose parent post does not exist on the same site."""
    return ops.orphaned_meta(_t(spark, root, "site_postmeta"), _t(spark, root, "site_posts"))


def purge_meta_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Postmeta rows whose key matches the transient or SEO plugin patterns."""
    return ops.purge_meta_patterns(_t(spark, root, "site_postmeta"))


def purge_meta_keys(spark: SparkSession, root: str) -> DataFrame:
    """Postmeta rows whose key is one of the plugin keys known to bloat the table."""
    return ops.purge_meta_keys(_t(spark, root, "site_postmeta"))


def failed_actions(spark: SparkSession, root: str) -> DataFrame:
    """Background jobs in failed state, of any age."""
    return ops.failed_actions(_t(spark, root, "site_actions"))


def finished_actions(spark: SparkSession, root: str, as_of: datetime | str | None = None, days: int = 31) -> DataFrame:
    """Completed or canceled jobs last attempted before the retention cutoff."""
    return ops.finished_actions(_t(spark, root, "site_actions"), as_datetime(as_of), days)


def truncate_tables(spark: SparkSession, root: str) -> DataFrame:
    """Plugin log tables each site would empty, with the rows removed."""
    return ops.truncate_tables(_t(spark, root, "site_tables"))


def action_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per site and queue status: jobs and their oldest and newest scheduled dates."""
    return ops.action_status_counts(_t(spark, root, "site_actions"))
