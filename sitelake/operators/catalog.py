"""Table catalog reports: sizes, size ranks, safety classes and drop plans.

The catalog has one row per table of each site's database and
environment, so it grows with the number of sites, not with their data;
per-site windows over it stay small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelake.functions.exprs import is_true

#: Core tables (after the site's prefix) whose loss breaks a site.
DANGER_TABLES = ("posts", "postmeta", "comments", "commentmeta", "users", "usermeta", "options", "terms",
                 "term_taxonomy", "term_relationships", "links")
#: Job-queue tables (after the prefix and ``actionscheduler_``) that are risky to drop.
CAUTION_QUEUE_TABLES = ("actions", "logs", "groups", "claims")
#: Substrings of table names holding disposable data (case-sensitive).
SAFE_NAME_PARTS = ("log", "cache", "backup", "trash", "transient", "stats", "analytics", "sessions", "temporary")

MB = 1048576


def table_bytes() -> Column:
    return F.coalesce("data_length", F.lit(0)) + F.coalesce("index_length", F.lit(0))


def mb_half_up(bytes_col: Column) -> Column:
    """Bytes as megabytes rounded half up to 2 places, computed exactly in integers."""
    hundredths = bytes_col.cast("bigint") * 100 + MB // 2
    whole = ((hundredths - F.pmod(hundredths, F.lit(MB))) / F.lit(MB)).cast("bigint")
    return (whole.cast("decimal(20,0)") / F.lit(100)).cast("decimal(18,2)")


def base_tables(catalog: DataFrame, env: str | None = None) -> DataFrame:
    out = catalog.filter(F.col("table_type") == "BASE TABLE")
    return out if env is None else out.filter(F.col("env") == env)


def safety() -> Column:
    """DANGER, CAUTION or SAFE by table name; the first matching rule wins."""
    name, prefix = F.col("table_name"), F.col("db_prefix")
    danger = name.isin(*[F.concat(prefix, F.lit(t)) for t in DANGER_TABLES])
    queue = name.isin(*[F.concat(prefix, F.lit("actionscheduler_" + t)) for t in CAUTION_QUEUE_TABLES])
    safe = F.lit(False)
    for part in SAFE_NAME_PARTS:
        safe = safe | name.contains(part)
    return (F.when(is_true(danger), "DANGER").when(is_true(queue), "CAUTION")
            .when(is_true(safe), "SAFE").otherwise("CAUTION"))


def size_rank(*partition: str) -> Column:
    """1 for the largest unrounded size within the partition, ties by table name."""
    w = Window.partitionBy(*partition).orderBy(table_bytes().desc(), F.col("table_name").asc())
    return F.row_number().over(w)


def classify_tables(catalog: DataFrame) -> DataFrame:
    """Every catalog row labelled DANGER, CAUTION or SAFE."""
    return catalog.select("site", "env", "table_name", safety().alias("safety"))


def table_sizes(catalog: DataFrame) -> DataFrame:
    """Base tables with size in MB, rows and engine, the site total per environment and a size rank."""
    w = Window.partitionBy("site", "env")
    sized = base_tables(catalog).withColumn("size_mb", mb_half_up(table_bytes()))
    return sized.select(
        "site", "env", "table_name", "size_mb",
        F.coalesce("table_rows", F.lit(0)).alias("table_rows"),
        F.coalesce("engine", F.lit("Unknown")).alias("engine"),
        F.sum("size_mb").over(w).cast("decimal(18,2)").alias("site_total_mb"),
        size_rank("site", "env").alias("size_rank"))


def largest_tables(catalog: DataFrame, k: int = 5, env: str = "production") -> DataFrame:
    """The ``k`` largest base tables per site (ties by name)."""
    ranked = base_tables(catalog, env).select("site", "table_name", table_bytes().alias("bytes"),
                                              size_rank("site").alias("rank"))
    return ranked.filter(F.col("rank") <= k)


def base_name() -> Column:
    """The table name without the site's prefix, when it starts with it."""
    return F.when(F.col("table_name").startswith(F.col("db_prefix")),
                  F.expr("substr(table_name, length(db_prefix) + 1)")).otherwise(F.col("table_name"))


def fleet_table_safety_sizes(catalog: DataFrame, env: str = "production") -> DataFrame:
    """Fleet-wide size per unprefixed table name and safety class.

    Aggregated per site first, so the distinct-site count needs no
    separate distinct pass.
    """
    per_site = (base_tables(catalog, env)
                .select("site", base_name().alias("base_name"), safety().alias("safety"),
                        mb_half_up(table_bytes()).alias("size_mb"),
                        F.coalesce("table_rows", F.lit(0)).alias("rows"))
                .groupBy("base_name", "safety", "site")
                .agg(F.sum("size_mb").alias("mb"), F.sum("rows").alias("rows")))
    return per_site.groupBy("base_name", "safety").agg(
        F.count(F.lit(1)).cast("bigint").alias("sites"),
        F.sum("mb").cast("decimal(18,2)").alias("total_mb"),
        F.sum("rows").cast("bigint").alias("total_rows"))


def table_cleanup_run(catalog: DataFrame, selection: str | Sequence[int] = "all-safe", force: bool = False,
                      env: str = "production") -> DataFrame:
    """Production base tables ranked by size and labelled, with the drop selection marked.

    ``selection`` is ``'all-safe'`` or a list of size ranks. DANGER tables
    are never selected unless ``force``.
    """
    rows = base_tables(catalog, env).select(
        "site", "table_name", mb_half_up(table_bytes()).alias("size_mb"), "table_rows",
        size_rank("site").alias("size_rank"), safety().alias("safety"))
    picked = _candidate(selection)
    allowed = F.lit(True) if force else (F.col("safety") != "DANGER")
    return rows.withColumn("selected", picked & allowed)


def _candidate(selection: str | Sequence[int]) -> Column:
    if isinstance(selection, str):
        if selection != "all-safe":
            raise ValueError(f"selection must be 'all-safe' or a list of ranks, not {selection!r}")
        return F.col("safety") == "SAFE"
    return F.col("size_rank").isin([int(r) for r in selection])


def plan_table_drops(catalog: DataFrame, selection: str | Sequence[int] = "all-safe", force: bool = False,
                     env: str = "production") -> DataFrame:
    """Per site: candidates per safety class, how many are planned and the megabytes freed."""
    rows = table_cleanup_run(catalog, selection, force, env).withColumn("_cand", _candidate(selection))
    cands = rows.filter(F.col("_cand"))
    return cands.groupBy("site").agg(
        F.count_if(F.col("safety") == "SAFE").cast("bigint").alias("safe"),
        F.count_if(F.col("safety") == "CAUTION").cast("bigint").alias("caution"),
        F.count_if(F.col("safety") == "DANGER").cast("bigint").alias("danger"),
        F.count_if(F.col("selected")).cast("bigint").alias("planned"),
        F.coalesce(F.sum(F.when(F.col("selected"), F.col("size_mb"))), F.lit(0)).cast("decimal(18,2)")
        .alias("mb_freed"))
