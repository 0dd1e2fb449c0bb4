"""Gapless numbering of rows inside groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitelake.session import ensure_checkpoint_dir

#: Rows that one window task sorts at most for one group.
CHUNK_ROWS = 1 << 16


def fix_rows(df: DataFrame) -> DataFrame:
    """``df`` with a row number ``_at``, written to the checkpoint folder so that later passes see the same rows."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.withColumn("_at", F.monotonically_increasing_id()).checkpoint()


def number_rows(fixed: DataFrame, group: str, name: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... without gaps inside each value of ``group``, to rows from :func:`fix_rows`.

    A group may hold most of the table. Rows are therefore numbered inside
    chunks of at most ``chunk_rows`` neighbouring rows, and each chunk starts
    where the earlier chunks of its group end. Repeated rows get numbers of
    their own, NULL is a group like any other, and an empty table stays empty.
    """
    chunk = F.floor(F.col("_at") / chunk_rows)
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (fixed.groupBy(F.col(group).alias("_group"), chunk.alias("_part")).count()
              .select("_group", "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start")))
    inside = Window.partitionBy(group, "_chunk").orderBy("_at")
    return (fixed.withColumn("_chunk", chunk).withColumn("_row", F.row_number().over(inside) - 1)
            .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_chunk") == F.col("_part")))
            .withColumn(name, F.col("_start") + F.col("_row"))
            .select(*(c for c in fixed.columns if c != "_at"), name))
