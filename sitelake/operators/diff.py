"""Row-by-row comparison of two snapshots of the site tables."""

from __future__ import annotations

import os
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelake.sources.snapshots import write_concurrently

#: What names a row of each table within its site.
ROW_KEYS = {"site_posts": "ID", "site_postmeta": "meta_id", "site_options": "option_name", "site_actions": "action_id", "site_users": "ID"}
KINDS = ("added", "removed", "changed", "same")


def row_changes(earlier: DataFrame, later: DataFrame, key: str) -> DataFrame:
    """Per site and key: how many distinct rows are ``added``, ``removed``, ``changed`` and the ``same``.

    Rows travel as their key and 128 bits of hashes that tell NULL from any
    value. Exactly repeated rows count once. Should a key have several
    different rows, as many as both sides can pair count as changed.
    """
    def hashed(df: DataFrame, side: str) -> DataFrame:
        values = [x for c in sorted(df.columns) for x in (F.col(c), F.col(c).isNull())]
        return df.select("site", F.col(key).cast("string").alias("key"), F.xxhash64(*values).alias("one"),
                         F.xxhash64(F.lit("two"), *values).alias("two"), *(F.lit(s == side).alias(s) for s in ("old", "new")))

    # Both groupings are by site and key first, so rows are shuffled once.
    both = hashed(earlier, "old").unionByName(hashed(later, "new")).repartition("site", "key")
    rows = both.groupBy("site", "key", "one", "two").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    sides = rows.groupBy("site", "key").agg(F.count_if(F.col("old") & ~F.col("new")).alias("old"),
                                            F.count_if(F.col("new") & ~F.col("old")).alias("new"),
                                            F.count_if(F.col("old") & F.col("new")).alias("same"))
    changed = F.least("old", "new")
    return sides.select("site", "key", (F.col("new") - changed).alias("added"), (F.col("old") - changed).alias("removed"),
                        changed.alias("changed"), "same")


def snapshot_diff(earlier: Mapping[str, DataFrame], later: Mapping[str, DataFrame], out: str | None = None) -> DataFrame:
    """Per table and site of either snapshot: rows added, removed, changed and left the same.

    With ``out`` the key of every row that is not the same is written there,
    with its ``kind``, one folder per table and site.
    """
    changes = {t: row_changes(earlier[t], later[t], ROW_KEYS[t]) for t in earlier}
    if out is not None:
        kind = F.explode(F.filter(F.array(*(F.when(F.col(k) > 0, F.lit(k)) for k in KINDS[:3])), lambda x: x.isNotNull()))
        write_concurrently({t: (df.select("site", "key", kind.alias("kind")), os.path.join(out, t), ("site",)) for t, df in changes.items()})
    return reduce(DataFrame.unionByName, [
        df.groupBy("site").agg(*(F.sum(k).alias(k) for k in KINDS)).select(F.lit(t).alias("table_name"), "site", *KINDS)
        for t, df in changes.items()])
