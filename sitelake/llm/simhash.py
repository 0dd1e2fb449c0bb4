"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

A BK-tree keys the children of a node by their Hamming distance to it. All
fingerprints within ``radius`` of a query then lie under edges whose distance
differs by at most ``radius`` from the query's own, so the others are skipped.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelake.llm.batches import small_batches
from sitelake.llm.components import connected_components
from sitelake.session import ensure_checkpoint_dir, new_run_dir

#: Fingerprints that one tree holds at most, on average.
TREE_SIZE = 4096


def simhash(text: bytes | None, shingle: int = 3) -> int:
    """The signed 64-bit SimHash of a UTF-8 text's word shingles.

    A-Z is lower-cased and words end at ASCII white space. A text with fewer
    words than a shingle is one shingle; a NULL or blank text gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(shingle, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends)], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """:func:`simhash` of a string column."""
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return hashed(text.cast("binary"))


class BKTree:
    """Distinct 64-bit integers, searched by Hamming distance."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while distance := (node[0] ^ value).bit_count():
            child = node[1].get(distance)
            if child is None:
                node[1][distance] = (value, {})
                return
            node = child

    def near(self, value: int, radius: int) -> Iterator[int]:
        """The tree's values that differ from ``value`` in at most ``radius`` bits."""
        open_nodes = [self.root] if self.root else []
        while open_nodes:
            node, children = open_nodes.pop()
            distance = (node ^ value).bit_count()
            if distance <= radius:
                yield node
            if children:
                open_nodes += [c for d in range(distance - radius, distance + radius + 1)
                               if (c := children.get(d)) is not None]


def _tree_links(keys: list[int], stored: list[bool], radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect all fingerprints of one tree and its queries as the near pairs do, without cycles."""
    mask = (1 << 64) - 1
    above: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := above.get(x, x)) != x:
            above[x] = above.get(up, up)
            x = up
        return x

    tree = BKTree()
    for key, keep in sorted(zip(keys, stored), key=lambda x: not x[1]):
        for other in tree.near(key & mask, radius):
            one, two = top(key & mask), top(other)
            if one != two:
                above[one] = two
                yield key, other - (1 << 64) if other >> 63 else other
        if keep:
            tree.add(key & mask)


def near_fingerprints(prints: DataFrame, radius: int, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links ``a``, ``b`` that join every two distinct values of ``fingerprint`` within ``radius`` bits.

    The links connect exactly the fingerprints that a chain of near pairs
    connects; pairs that a chain already joins are left out.

    64 bits are cut into ``radius + 2`` blocks. Two near fingerprints agree in
    two blocks at least, so each pair of blocks deals the fingerprints out to
    trees by their bits there. Where more than ``tree_size`` fingerprints
    agree, they are spread over several trees and each one also queries the
    trees after its own.
    """
    blocks = radius + 2
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [sum(((1 << edges[k + 1]) - 1) ^ ((1 << edges[k]) - 1) for k in pair)
             for pair in combinations(range(blocks), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    dealt = prints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(k).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
        for k, m in enumerate(signed)])).alias("at")).select("fingerprint", "at.*")
    shared = dealt.groupBy("pair", "bits").count().where("count > 1")
    trees = F.ceil(F.col("count") / tree_size).cast("int")
    queries = (dealt.join(shared, ["pair", "bits"])
               .withColumn("own", F.pmod(F.xxhash64("fingerprint"), trees).cast("int"))
               .withColumn("tree", F.explode(F.sequence("own", trees - 1)))
               .select("pair", "bits", "tree", "fingerprint", (F.col("own") == F.col("tree")).alias("stored")))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, keys, stored = None, [], []
        found: list[tuple[int, int]] = []
        for batch in batches:
            for *key, value, keep in zip(*(batch[c].tolist() for c in batch.columns)):
                if key != name:
                    found += _tree_links(keys, stored, radius)
                    name, keys, stored = key, [], []
                keys.append(value)
                stored.append(keep)
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")
            found = []
        yield pd.DataFrame([*_tree_links(keys, stored, radius)], columns=["a", "b"], dtype="int64")

    return (queries.repartition("pair", "bits", "tree").sortWithinPartitions("pair", "bits", "tree")
            .mapInPandas(search, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    the component is the smallest ``doc_id`` that links reach, the document's
    own included. NULL and blank texts have fingerprint 0 and link like any
    other. Repeated rows stay; a NULL ``doc_id`` never names a component
    unless all of its documents lack one. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    small_batches(docs.sparkSession)
    hashed = docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint")).checkpoint()
    prints = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    joined = connected_components(near_fingerprints(prints, radius), "a", "b")
    linked = prints.join(joined, F.col("fingerprint") == F.col("node"), "left")
    group = F.coalesce("component", "fingerprint")
    lowest = linked.groupBy(group.alias("group")).agg(F.min("first").alias("component_id"))
    named = (linked.select(F.col("fingerprint").alias("print"), group.alias("group")).join(lowest, "group")
             .select("print", "component_id"))
    return hashed.join(named, F.col("fingerprint") == F.col("print")).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: one of the smallest ``doc_id``.

    Rows are told apart even if they repeat a ``doc_id`` or lack one; one
    without an id stays only if its whole group has none. Rows are known by
    their file and place in it. If ``docs`` does not come from files, it is
    written to a new folder of the shared work root first. Later passes see
    only these places, and the texts meet a list of the rows that go.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near-duplicates")
    columns = [F.struct(*docs.columns).alias("doc"), F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at")]
    try:
        rows = docs.select(*columns)
    except AnalysisException:
        docs.write.parquet(os.path.join(folder, "rows"))
        rows = spark.read.parquet(os.path.join(folder, "rows")).select(*columns)
    place = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", "file", "at")
    (near_duplicates(rows.select(place.alias("doc_id"), "doc.text"), shingle, radius).where("doc_id != component_id")
     .select("doc_id.file", "doc_id.at").write.parquet(os.path.join(folder, "removed")))
    return rows.join(spark.read.parquet(os.path.join(folder, "removed")), ["file", "at"], "left_anti").select("doc.*")
