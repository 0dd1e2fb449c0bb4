"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelake.session import ensure_checkpoint_dir


def _lowest(pairs: DataFrame) -> DataFrame:
    """Each ``u`` with the smallest of itself and its neighbours ``v``."""
    return pairs.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("c"), F.least("u", "m").alias("m"))


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) of every node with an edge.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. Each
    step is a minimum per node (combined before the shuffle) and a join, so a
    node with very many neighbours never has to fit in one task. Edge
    direction, repeated edges and loops don't matter; edges with a NULL end
    are ignored; no edges give no rows.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    state = (edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v")))
             .distinct().checkpoint())
    before = None
    while True:
        both = state.unionByName(state.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.join(_lowest(both), F.col("u") == F.col("c")).where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        known = _lowest(large)
        small = large.join(known, F.col("u") == F.col("c"))
        state = (small.select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(small.select("u", F.col("m").alias("v")))
                 .where("u != v").distinct().checkpoint())
        now = state.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    tops = state.select(F.col("v").alias("node")).distinct()
    return (state.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(tops.withColumn("component", F.col("node"))))
