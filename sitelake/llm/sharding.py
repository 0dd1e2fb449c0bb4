"""Weighted rendezvous hashing of record keys over shards."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelake.llm.numbering import fix_rows, number_rows


def rendezvous_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard of ``key`` among the weighted shards, as an integer.

    Every shard draws a number for the key from a hash of both, and the
    highest ``-weight / ln(draw)`` wins. A shard's share of the keys follows
    its weight. A new shard only takes keys, and a removed one only gives its
    own away; no key moves between the others. Equal keys, NULL ones too,
    share a shard.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError("every shard needs a positive weight")

    def bid(shard: int, weight: float) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / float(1 << 53)
        return F.struct((-weight / F.log(draw)).alias("score"), F.lit(shard).alias("shard"))

    bids = [bid(s, w) for s, w in sorted(weights.items())]
    return (bids[0] if len(bids) == 1 else F.greatest(*bids))["shard"]


def assign_shards(records: DataFrame, key: str, weights: Mapping[int, float],
                  grown: Mapping[int, float] | None = None) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's gapless place in its shard.

    With ``grown`` a column ``grown_shard`` tells where the record would go
    under those weights. Columns of these names in ``records`` are replaced.
    """
    shards = {"shard": rendezvous_shard(F.col(key), weights)}
    if grown is not None:
        shards["grown_shard"] = rendezvous_shard(F.col(key), grown)
    record = F.struct("*").dropFields(*shards, "slot").alias("record")
    placed = records.select(record, *[shard.alias(name) for name, shard in shards.items()])
    return number_rows(fix_rows(placed), "shard", "slot").select("record.*", *shards, "slot")


def equal_weights(shards: int) -> dict[int, float]:
    """Shards ``0 .. shards - 1`` of weight one."""
    return dict.fromkeys(range(shards), 1.0)
