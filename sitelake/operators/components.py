"""Plugins, themes and core per site: pending updates, fleet inventory and plugin switch plans."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PluginProfile:
    """Plugins to switch off, on or remove when a site is cloned or cleaned."""

    name: str
    deactivate: tuple[str, ...] = ()
    activate: tuple[str, ...] = ()
    delete: tuple[str, ...] = ()


#: Switches applied after a clone to a developer machine, to a staging copy, and after a full cleanup.
PLUGIN_PROFILES = {
    "pull": PluginProfile(
        "pull",
        deactivate=("worker", "wp-rocket", "passwords-evolved"),
        activate=("query-monitor", "acf-theme-code-pro")),
    "staging": PluginProfile(
        "staging",
        deactivate=("query-monitor", "acf-theme-code-pro", "wp-seopress"),
        delete=("query-monitor", "acf-theme-code-pro", "wp-seopress")),
    "cleanup": PluginProfile(
        "cleanup",
        deactivate=("jetpack", "google-listings-and-ads", "woocommerce-services", "official-mailerlite-sign-up-forms",
                    "woo-mailerlite", "gravitysmtp", "wp-seopress", "wp-seopress-pro", "akismet", "instagram-feed",
                    "feeds-for-youtube", "acf-theme-code-pro"),
        activate=("query-monitor",)),
}


def plugins(components: DataFrame, env: str = "production") -> DataFrame:
    return components.filter((F.col("env") == env) & (F.col("kind") == "plugin"))


def pending_updates(components: DataFrame, env: str = "production") -> DataFrame:
    """Per site with components in ``env``: plugin and theme updates available, and whether core has one."""
    avail = F.col("update") == "available"
    return components.filter(F.col("env") == env).groupBy("site").agg(
        F.count_if((F.col("kind") == "plugin") & avail).cast("bigint").alias("plugin_updates"),
        F.count_if((F.col("kind") == "theme") & avail).cast("bigint").alias("theme_updates"),
        F.coalesce(F.bool_or((F.col("kind") == "core") & avail), F.lit(False)).alias("core_update"))


def plugin_fleet_inventory(components: DataFrame, env: str = "production") -> DataFrame:
    """Per plugin name: sites where it is installed, active, has an update pending, or an unreadable version.

    Flags are reduced per (name, site) first, so the distinct-site counts
    are plain sums.
    """
    per_site = plugins(components, env).groupBy("name", "site").agg(
        F.max((F.col("status") == "active").cast("int")).alias("a"),
        F.max((F.col("update") == "available").cast("int")).alias("u"),
        F.max(F.col("version").isNull().cast("int")).alias("v"))
    return per_site.groupBy("name").agg(
        F.count(F.lit(1)).cast("bigint").alias("installed"),
        F.sum(F.coalesce("a", F.lit(0))).cast("bigint").alias("active"),
        F.sum(F.coalesce("u", F.lit(0))).cast("bigint").alias("updates"),
        F.sum("v").cast("bigint").alias("unreadable_version"))


def plan_plugin_states(components: DataFrame, profile: str | PluginProfile, env: str = "production") -> DataFrame:
    """Deactivations (listed and active), activations (listed, installed and inactive) and deletions
    (listed and installed) per site, with the status before and after."""
    p = PLUGIN_PROFILES[profile] if isinstance(profile, str) else profile
    rows = plugins(components, env)
    parts = []
    for action, names, cond, after in (
            ("deactivate", p.deactivate, F.col("status") == "active", F.lit("inactive")),
            ("activate", p.activate, F.col("status") == "inactive", F.lit("active")),
            ("delete", p.delete, F.lit(True), F.lit(None).cast("string"))):
        if names:
            parts.append(rows.filter(F.col("name").isin(list(names)) & cond).select(
                F.lit(p.name).alias("profile"), "site", F.col("name").alias("plugin"), F.lit(action).alias("action"),
                F.col("status").alias("status_before"), after.alias("status_after")))
    return reduce(DataFrame.unionByName, parts).dropDuplicates(["profile", "site", "plugin", "action"])


def apply_plugin_plan(components: DataFrame, plan: DataFrame, env: str = "production") -> DataFrame:
    """The components table after a plan: statuses switched, deleted plugins removed."""
    final = (plan.groupBy("site", F.col("plugin").alias("name"))
             .agg(F.max(F.col("action") == "delete").alias("_deleted"),
                  F.max(F.when(F.col("action") != "delete", F.col("status_after"))).alias("_after")))
    scoped = (F.col("env") == env) & (F.col("kind") == "plugin")
    joined = components.join(final, ["site", "name"], "left")
    kept = joined.filter(~(scoped & F.coalesce("_deleted", F.lit(False))))
    status = F.when(scoped & F.col("_after").isNotNull(), F.col("_after")).otherwise(F.col("status"))
    return kept.withColumn("status", status).select(*components.columns)


def active_plugin_counts(components: DataFrame, env: str = "production") -> DataFrame:
    """Per site: plugins of ``env`` with status active."""
    return plugins(components, env).groupBy("site").agg(
        F.count_if(F.col("status") == "active").cast("bigint").alias("active_plugins"))


def listed_counts(components: DataFrame, names: Sequence[str], status: str | None, alias: str,
                  env: str = "production") -> DataFrame:
    """Per site: plugins of ``env`` among ``names`` (with ``status`` if given)."""
    cond = F.col("name").isin(list(names))
    if status is not None:
        cond = cond & (F.col("status") == status)
    return plugins(components, env).groupBy("site").agg(F.count_if(cond).cast("bigint").alias(alias))
