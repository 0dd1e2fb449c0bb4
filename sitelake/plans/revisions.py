"""Removing surplus post revisions and their meta rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitelake.sources.snapshots import read_written, write_concurrently

#: Revisions of a post that a full cleanup leaves.
KEPT_REVISIONS = 3


def surplus_revisions(posts: DataFrame, keep: int = KEPT_REVISIONS) -> DataFrame:
    """Revisions that come after the ``keep`` newest of their parent, with their ``rank``.

    The newest ``post_date`` ranks first, NULL dates last, equal dates by the
    larger ID. Repeated rows are one revision. Only ids and dates are sorted.
    """
    revisions = posts.filter((F.lower("post_type") == "revision") & (F.col("post_parent") != 0)).select(
        "site", "ID", "post_parent", "post_date").distinct()
    newest = Window.partitionBy("site", "post_parent").orderBy(F.desc_nulls_last("post_date"), F.desc("ID"))
    return revisions.withColumn("rank", F.row_number().over(newest)).filter(F.col("rank") > keep)


def trim_post_revisions(posts: DataFrame, postmeta: DataFrame, keep: int = KEPT_REVISIONS, out: str | None = None) -> DataFrame:
    """Each surplus revision with its rank and the number of its meta rows, which go too.

    With ``out`` both tables are written there without these rows; without it
    nothing is written. The returned rows are the same.
    """
    removed = surplus_revisions(posts, keep)
    meta = postmeta.select("site", F.col("post_id").alias("ID")).join(removed.select("site", "ID"), ["site", "ID"], "left_semi")
    report = removed.join(meta.groupBy("site", "ID").agg(F.count("*").alias("meta_rows")), ["site", "ID"], "left").select(
        F.lit(keep).alias("keep"), "site", "ID", "post_parent", "post_date", "rank", F.coalesce("meta_rows", F.lit(0)).alias("meta_rows"))
    if out is None:
        return report
    path = os.path.join(out, "removed_revisions")
    write_concurrently({"removed": (report, path, ())})
    written = read_written(posts.sparkSession, path, report.schema)
    gone = written.select("site", "ID")
    write_concurrently({
        "site_posts": (posts.join(gone, ["site", "ID"], "left_anti").select(*posts.columns), os.path.join(out, "site_posts"), ("site",)),
        "site_postmeta": (postmeta.join(gone.withColumnRenamed("ID", "post_id"), ["site", "post_id"], "left_anti").select(*postmeta.columns),
                          os.path.join(out, "site_postmeta"), ("site",))})
    return written
