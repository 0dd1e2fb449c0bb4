"""Replays the request log against caches of different lifetimes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelake.operators.cdn import with_cache_rules

#: Edge lifetimes in seconds: an hour, a day and the thirty days of the cache rules.
LIFETIMES = (3_600, 86_400, 2_592_000)


def misses(times: np.ndarray, lifetime: int, last: int | None) -> list[int]:
    """The places of ``times``, in ascending order, that find no fresh entry; ``last`` is the time of the miss before them."""
    found, at = [], 0 if last is None else int(np.searchsorted(times, last + lifetime))
    while at < len(times):
        found.append(at)
        at = int(np.searchsorted(times, times[at] + lifetime))
    return found


def cache_ttl_what_if(requests: DataFrame, lifetimes: Sequence[int] = LIFETIMES) -> DataFrame:
    """Per lifetime and zone: requests, those that may be cached, cache hits, their share, and bytes from the origin.

    The first request for a URL is a miss and fills the cache; the next miss
    is the first request at least a lifetime later, and all between are hits.
    Probes are left out and repeated deliveries count once. Each URL's
    requests are sorted by Spark and read as a stream: between two batches
    only the time of the latest miss is kept, however many requests there are.
    """
    traffic = (with_cache_rules(requests.filter(F.col("probe").isNull()).select("request_id", "zone", "ts", "url", "cookie", "bytes"))
               .select("request_id", "zone", "url", F.unix_micros("ts").alias("micros"), "bytes",
                       F.coalesce("cache", F.lit(False)).alias("cacheable")).distinct())

    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        entry, last = None, {}
        for batch in batches:
            times, sizes, found, at = batch.micros.to_numpy(), batch.bytes.to_numpy(), [], 0
            for key, rows in groupby(zip(batch.zone, batch.url)):
                end = at + sum(1 for _ in rows)
                if key != entry:
                    entry, last = key, {}
                for lifetime in lifetimes:
                    if missed := misses(times[at:end], lifetime * 1_000_000, last.get(lifetime)):
                        last[lifetime] = int(times[at + missed[-1]])
                        found.append((lifetime, key[0], len(missed), int(sizes[at:end][missed].sum())))
                at = end
            yield pd.DataFrame(found, columns=["ttl", "zone", "misses", "miss_bytes"])

    missed = (traffic.filter("cacheable").select("zone", "url", "micros", "request_id", "bytes")
              .repartition("zone", "url").sortWithinPartitions("zone", "url", "micros", "request_id")
              .mapInPandas(replay, "ttl long, zone string, misses long, miss_bytes long")
              .groupBy("ttl", "zone").agg(F.sum("misses").alias("misses"), F.sum("miss_bytes").alias("miss_bytes")))
    totals = traffic.groupBy("zone").agg(F.count("*").alias("requests"), F.count_if("cacheable").alias("cacheable"),
                                         F.coalesce(F.sum(F.when(~F.col("cacheable"), F.col("bytes"))), F.lit(0)).alias("other_bytes"))
    hits = F.col("cacheable") - F.coalesce("misses", F.lit(0))
    return (totals.withColumn("ttl", F.explode(F.array(*(F.lit(t).cast("long") for t in lifetimes))))
            .join(missed, ["ttl", "zone"], "left")
            .select("ttl", "zone", "requests", "cacheable", hits.alias("hits"), (hits / F.col("requests")).alias("hit_ratio"),
                    (F.col("other_bytes") + F.coalesce("miss_bytes", F.lit(0))).alias("origin_bytes")))
