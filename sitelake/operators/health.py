"""One row per site on all that is known about its health."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What each measure adds up to or, for the last three, says; in the order of the report.
COUNTS = ("removable_rows", "failed_actions", "pending_updates", "malformed_values")
MEASURES = {"database_mb": "decimal(18,2)", **dict.fromkeys(COUNTS, "bigint"), "url_mismatch": "boolean",
            "cdn_verdict": "string", "culprits": "array<string>"}


def site_health(findings: Mapping[str, DataFrame], sites: Sequence[DataFrame] = ()) -> DataFrame:
    """The measures of :data:`MEASURES` for each site, and ``problems``: the names of those that show one, sorted.

    ``findings`` has by measure a table of ``site`` and the measure. Counts
    may come in any number of rows per site and are added up; the other
    measures have at most one row. Every site of ``findings`` and of
    ``sites`` gets a row, NULL like any other; sites are told apart by case.
    Without findings counts and sizes are 0, ``culprits`` is empty and the
    others are NULL.

    All tables meet in one aggregation instead of a join each, and counts
    are combined before they are shuffled.
    """
    def aligned(df: DataFrame, own: str | None) -> DataFrame:
        return df.select("site", *[(F.col(m) if m == own else F.lit(None)).cast(kind).alias(m) for m, kind in MEASURES.items()])

    parts = [aligned(df, measure) for measure, df in findings.items()] + [aligned(df.select("site").distinct(), None) for df in sites]
    sums = [F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in COUNTS]
    found = reduce(DataFrame.unionByName, parts).groupBy("site").agg(
        F.coalesce(F.max("database_mb"), F.lit(0)).cast("decimal(18,2)").alias("database_mb"), *sums,
        F.max("url_mismatch").alias("url_mismatch"), F.max("cdn_verdict").alias("cdn_verdict"),
        F.coalesce(F.max("culprits"), F.array().cast("array<string>")).alias("culprits"))
    shown = {**{m: F.col(m) > 0 for m in COUNTS}, "url_mismatch": F.col("url_mismatch"),
             "cdn_verdict": F.col("cdn_verdict") == "FAIL", "culprits": F.size("culprits") > 0}
    problems = F.array_compact(F.array(*[F.when(shown[m], F.lit(m)) for m in sorted(shown)]))
    return found.select("site", *MEASURES, problems.alias("problems"))
