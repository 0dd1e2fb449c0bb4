"""Plugin trial log jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sitelake.operators import logs as ops
from sitelake.sources.tables import read_table


def _trials(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "plugin_trials")


def fatal_error_lines(spark: SparkSession, root: str) -> DataFrame:
    """The first fatal error lines of each trial's log."""
    return ops.fatal_error_lines(_trials(spark, root))


def fatal_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Fatal error lines grouped by message signature per site."""
    return ops.fatal_error_summary(_trials(spark, root))


def isolate_culprits(spark: SparkSession, root: str, skip: Sequence[str] = ops.DEFAULT_SKIP) -> DataFrame:
    """Each trial's verdict and the plugins whose deactivation clears the fatal error."""
    return ops.isolate_culprits(_trials(spark, root), skip)


def plugin_diagnostics(spark: SparkSession, root: str, skip: Sequence[str] = ops.DEFAULT_SKIP) -> DataFrame:
    """Per site summary of recorded plugin trials."""
    return ops.plugin_diagnostics(_trials(spark, root), skip)
