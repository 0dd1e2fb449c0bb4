"""Upload folder manifests: file selection, sync plans and storage reports.

A manifest has one row per file (site, env, path, size, mtime); syncs are
joins of two manifests on ``(site, path)`` rather than file-system walks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelake.functions.exprs import instant, is_true, matches_any_glob
from sitelake.functions.sites import restrict_to_sites

#: File names a pull leaves behind unless told otherwise.
DEFAULT_EXCLUDES = ("*.pdf", "*.docx", "*.zip")
WINDOWS = ("all", "week", "latest")


def month_folders(as_of: datetime) -> tuple[str, str]:
    """``YYYY/MM/`` of ``as_of``'s month and of the month before (with the year rollover)."""
    first = as_of.replace(day=1)
    prev = first - timedelta(days=1)
    return f"{as_of:%Y/%m}/", f"{prev:%Y/%m}/"


def select_files(manifest: DataFrame, as_of: datetime, window: str = "all", excludes: Sequence[str] = DEFAULT_EXCLUDES,
                 include: Sequence[str] = (), env: str | None = "production") -> DataFrame:
    """Files of ``env`` by time window, exclude globs on the file name and an optional include list.

    ``week`` keeps files modified in the 7 days before ``as_of``; ``latest``
    keeps this and last month's ``YYYY/MM/`` folders. Globs are
    case-sensitive, so ``x.PDF`` is not excluded by ``*.pdf``.
    """
    if window not in WINDOWS:
        raise ValueError(f"window must be one of {WINDOWS}, not {window!r}")
    df = manifest if env is None else manifest.filter(F.col("env") == env)
    if window == "week":
        df = df.filter(F.col("mtime") > instant(as_of - timedelta(days=7)))
    elif window == "latest":
        this, prev = month_folders(as_of)
        df = df.filter(F.col("path").startswith(this) | F.col("path").startswith(prev))
    if excludes:
        df = df.filter(~matches_any_glob(F.substring_index("path", "/", -1), list(excludes)))
    if include:
        cond = F.lit(False)
        for prefix in include:
            cond = cond | F.col("path").startswith(prefix)
        df = df.filter(is_true(cond))
    return df.select("site", "path", "size", "mtime")


def compare_manifests(source: DataFrame, target: DataFrame, require_target: bool = True) -> DataFrame:
    """Source files marked 'new', 'changed' (size or mtime differs, NULL-safe) or 'same',
    for sites that have any target file (or all sites without ``require_target``).
    Target-only files are not listed."""
    tgt = target.select("site", "path", F.col("size").alias("_tsize"), F.col("mtime").alias("_tmtime"),
                        F.lit(True).alias("_present")).dropDuplicates(["site", "path"])
    joined = source.select("site", "path", "size", "mtime").join(tgt, ["site", "path"], "left")
    action = (F.when(F.col("_present").isNull(), "new")
              .when(~F.col("size").eqNullSafe(F.col("_tsize")) | ~F.col("mtime").eqNullSafe(F.col("_tmtime")), "changed")
              .otherwise("same"))
    planned = joined.select("site", "path", "size", "mtime", action.alias("action"))
    return restrict_to_sites(planned, target.select("site"), keep=True) if require_target else planned


def sync_plan(manifest: DataFrame, source_env: str = "production", target_env: str = "local") -> DataFrame:
    """Every source-env file of sites present in the target env, marked new, changed or same."""
    return compare_manifests(manifest.filter(F.col("env") == source_env), manifest.filter(F.col("env") == target_env))


def transfer_plan(manifest: DataFrame, as_of: datetime, source_env: str, target_env: str, window: str = "all",
                  excludes: Sequence[str] = DEFAULT_EXCLUDES, include: Sequence[str] = ()) -> DataFrame:
    """Selected source files to copy (new or changed); unchanged and target-only files are left out."""
    src = select_files(manifest, as_of, window, excludes, include, env=source_env)
    return compare_manifests(src, manifest.filter(F.col("env") == target_env)).filter(F.col("action") != "same")


def target_only_files(manifest: DataFrame, source_env: str = "production",
                      copies: Sequence[str] = ("staging", "local")) -> DataFrame:
    """Files of a copy with no source file at the same (site, path); syncs keep them as they never delete."""
    src = manifest.filter(F.col("env") == source_env).select("site", "path")
    return (manifest.filter(F.col("env").isin(list(copies))).join(src, ["site", "path"], "left_anti")
            .select("site", "env", "path", "size", "mtime"))


def directory_sizes(manifest: DataFrame, depth: int = 1) -> DataFrame:
    """Bytes and files per leading ``depth`` path components of each site's upload folder."""
    entry = F.substring_index("path", "/", depth)
    return manifest.groupBy("site", "env", entry.alias("entry")).agg(
        F.sum("size").cast("bigint").alias("bytes"), F.count(F.lit(1)).cast("bigint").alias("files"))


def upload_month_sizes(manifest: DataFrame) -> DataFrame:
    """Files, bytes and newest mtime per ``YYYY/MM`` upload folder."""
    dated = manifest.filter(F.col("path").rlike(r"^[0-9]{4}/[0-9]{2}/"))
    return dated.groupBy("site", "env", F.substring("path", 1, 7).alias("folder")).agg(
        F.count(F.lit(1)).cast("bigint").alias("files"), F.sum("size").cast("bigint").alias("bytes"),
        F.max("mtime").alias("newest_mtime"))


def upload_size_quantiles(manifest: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact file count and approximate median, 90th and 99th percentile size per site and env.

    The mergeable quantile sketch keeps rank error under ``files / accuracy``
    and is combined map-side, so a hot site never lands in one task whole.
    """
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    agg = manifest.groupBy("site", "env").agg(F.count(F.lit(1)).cast("bigint").alias("files"), q.alias("_q"))
    return agg.select("site", "env", "files", *[F.col("_q")[i].cast("bigint").alias(n)
                                               for i, n in enumerate(("p50", "p90", "p99"))])
