"""The health check of all sites."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelake.jobs import catalog, cdn, cleanup, components, logs, options, rewrite
from sitelake.operators.health import site_health
from sitelake.sources.tables import read_table


def site_health_report(spark: SparkSession, root: str, as_of: datetime | str | None = None) -> DataFrame:
    """Per site: database size, removable rows, failed jobs, pending updates, broken values, URL mismatch, CDN verdict
    and culprit plugins, with the names of the measures that show a problem."""
    def total(df: DataFrame, measure: str, *counts: str) -> DataFrame:
        return df.select("site", sum((F.col(c) for c in counts), F.lit(0)).alias(measure))

    def each(df: DataFrame, measure: str) -> DataFrame:
        return df.select("site", F.lit(1).alias(measure))

    updates = components.pending_updates(spark, root).withColumn("core", F.col("core_update").cast("int"))
    zones = cdn.resolve_zones(spark, root).join(cdn.audit_verdicts(spark, root), "zone_id")
    findings = {
        "database_mb": catalog.table_sizes(spark, root).where(F.col("env") == "production").select(
            "site", F.col("site_total_mb").alias("database_mb")),
        "removable_rows": total(cleanup.fleet_cleanup_counts(spark, root, as_of), "removable_rows",
                                "transients_expired", "orphaned_postmeta", "auto_drafts", "edit_locks"),
        "failed_actions": each(cleanup.failed_actions(spark, root), "failed_actions"),
        "pending_updates": total(updates, "pending_updates", "plugin_updates", "theme_updates", "core"),
        "malformed_values": each(rewrite.malformed_serialized_values(spark, root), "malformed_values"),
        "url_mismatch": options.site_urls(spark, root).select("site", F.col("mismatch").alias("url_mismatch")),
        "cdn_verdict": zones.select("site", F.col("verdict").alias("cdn_verdict")),
        "culprits": logs.plugin_diagnostics(spark, root).select("site", "culprits"),
    }
    others = [read_table(spark, root, t) for t in ("site_actions", "site_components", "site_tables")]
    return site_health(findings, others)
