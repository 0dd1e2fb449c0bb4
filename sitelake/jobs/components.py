"""Component jobs: pending updates, plugin inventory and plugin switch plans."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from sitelake.operators import components as ops
from sitelake.sources.tables import read_table


def _components(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "site_components")


def pending_updates(spark: SparkSession, root: str, env: str = "production") -> DataFrame:
    """Per site: plugin and theme updates available and whether core has one."""
    return ops.pending_updates(_components(spark, root), env)


def plugin_fleet_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per plugin: sites where it is installed, active, has an update, or an unreadable version."""
    return ops.plugin_fleet_inventory(_components(spark, root))


def plan_plugin_states(spark: SparkSession, root: str,
                       profiles: tuple[str, ...] = ("pull", "staging", "cleanup")) -> DataFrame:
    """Planned plugin deactivations, activations and deletions per site for each profile."""
    comps = _components(spark, root)
    return reduce(DataFrame.unionByName, [ops.plan_plugin_states(comps, p) for p in profiles])
