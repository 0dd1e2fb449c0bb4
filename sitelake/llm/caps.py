"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; a vector passes those it has the highest products
with, and equally many whatever its place. Near vectors pass many filters
together, others hardly any. The directions form a product code: each joins
one of many random half-directions to one of as many others, so that a vector
finds the filters it passes from two short lists of products.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelake.llm.components import connected_components
from sitelake.session import ensure_checkpoint_dir

#: Filters that a vector passes, and vectors that pass a filter on average.
PASSED, MEMBERS = 48, 64
#: Made-up pairs at the lowest cosine that try out a number of filters, and how many of them may share none.
PAIRS, MISSED = 2000, 2
#: Vectors of a filter that one task compares with as many others.
BLOCK = 1024


@lru_cache(maxsize=4)
def half_directions(dims: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """``count`` random directions, as columns, in each of two random subspaces that share the dimensions.

    A subspace of one dimension has only two directions.
    """
    rng = np.random.default_rng(dims)
    turned = np.linalg.qr(rng.standard_normal((dims, dims)))[0]
    found = []
    for part in (turned[:, :dims // 2], turned[:, dims // 2:]):
        size = part.shape[1]
        made = rng.standard_normal((size, count)) if size > 1 else np.array([[1.0, -1.0]] * size).reshape(size, 2)
        found.append(part @ (made / np.linalg.norm(made, axis=0) if size else made))
    return tuple(found)


def _highest(products: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The columns of the ``most`` highest values of each row, highest first, and the values."""
    at = np.argpartition(-products, min(most, products.shape[1]) - 1, axis=1)[:, :most]
    at = np.take_along_axis(at, np.argsort(-np.take_along_axis(products, at, 1), axis=1), 1)
    return at, np.take_along_axis(products, at, 1)


def passed_filters(vectors: np.ndarray, count: int, passed: int) -> list[np.ndarray]:
    """The sorted numbers of the ``passed`` filters nearest to each vector, of ``count * count``."""
    first, second = half_directions(vectors.shape[1], count)
    # The sum of the i-th and the j-th highest product has i * j - 1 sums above it at least.
    i, j = np.array([(i, j) for i in range(min(passed, first.shape[1])) for j in range(min(passed // (i + 1), second.shape[1]))]).T
    found = []
    for at in range(0, len(vectors), 256):
        (one, a), (two, b) = (_highest(vectors[at:at + 256] @ half, passed) for half in (first, second))
        best, _ = _highest(a[:, i] + b[:, j], passed)
        numbers = np.take_along_axis(one[:, i] * second.shape[1] + two[:, j], best, 1)
        found += list(np.sort(numbers, axis=1).astype(np.int64))
    return found


@lru_cache(maxsize=64)
def half_count(dims: int, wanted: int, passed: int, cosine: float) -> int:
    """The largest number of half-directions, up to about ``wanted``, with which pairs at ``cosine`` share a filter.

    The more filters there are, the closer to a vector are those it passes.
    With few dimensions they would soon be closer than its near vectors.
    """
    one, other = np.random.default_rng(dims + 1).standard_normal((2, PAIRS, dims))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other /= np.maximum(np.linalg.norm(other, axis=1, keepdims=True), 1e-12)
    other = cosine * one + np.sqrt(max(0.0, 1 - cosine ** 2)) * other
    while True:
        sides = (np.stack(passed_filters(side, wanted, passed)) for side in (one, other))
        shared = sum(np.isin(a, b, assume_unique=True).any() for a, b in zip(*sides))
        if wanted == 1 or PAIRS - shared <= MISSED:
            return wanted
        wanted = wanted * 4 // 5


def _links(ids: np.ndarray, vectors: np.ndarray, copies: np.ndarray, filters: list, sides: tuple, own: int,
           cosine: float) -> pd.DataFrame:
    """Per vector of one task: the copies it links to, and the lowest id that its links here lead to.

    Pairs that share an earlier filter are left to it, so none counts twice.
    """
    earlier = [f[:np.searchsorted(f, own)] for f in filters]
    names, at, counts = np.unique(np.concatenate(earlier), return_inverse=True, return_counts=True)
    shared = np.zeros((len(ids), len(names)), dtype=np.float32)
    shared[np.repeat(np.arange(len(ids)), [len(e) for e in earlier]), at] = 1
    shared = shared[:, counts > 1]
    one, two = (np.flatnonzero(s) for s in sides)
    near = (vectors[one] @ vectors[two].T >= cosine) & (shared[one] @ shared[two].T == 0)
    if one is two or np.array_equal(one, two):
        near = np.triu(near, 1)
    i, j = (side[k] for side, k in zip((one, two), np.nonzero(near)))
    links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
    low = ids.copy()
    while True:
        before = low.copy()
        np.minimum.at(low, i, low[j])
        np.minimum.at(low, j, low[i])
        if np.array_equal(before, low):
            break
    has = links > 0
    return pd.DataFrame({"id": ids[has], "links": links[has].astype(np.int64), "low": low[has]})


def near_vectors(table: DataFrame, cosine: float = 0.95, passed: int = PASSED, members: int = MEMBERS,
                 block: int = BLOCK) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of every row of ``table`` (``vec_id``, ``embedding``).

    Two vectors of one length are linked if their cosine, in double precision,
    is at least ``cosine``. ``component_id`` is the smallest ``vec_id`` that
    links reach, the vector's own included. Equal vectors are searched once
    and count as often as they occur; different vectors may share a
    ``vec_id``. Vectors that are NULL, empty, zero, or
    hold a NULL, NaN or infinity have no links. The number of filters grows
    with that of the vectors, as far as near vectors still share some. Vectors of a filter with more than ``block``
    are compared block by block in tasks of their own.
    """
    spark = table.sparkSession
    ensure_checkpoint_dir(spark)
    vector = F.col("embedding").cast("array<double>")
    limits = F.lit(float("-inf")), F.lit(float("inf"))
    good = (F.size("embedding") > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (x > limits[0]) & (x < limits[1])) \
        & F.exists(vector, lambda x: x != 0)
    rows = table.select("vec_id", F.when(good, vector).alias("vector"))
    classes = (rows.where("vector IS NOT NULL").groupBy("vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
               .withColumn("id", F.monotonically_increasing_id()).checkpoint())
    count = int(np.ceil(np.sqrt(max(classes.count() * passed / members, 2 * passed))))

    def filtered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby(batch.vector.str.len()):
                unit = np.stack(part.vector.to_list())
                unit = unit / np.abs(unit).max(axis=1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                halves = half_count(unit.shape[1], count, passed, cosine)
                yield part[["id", "copies"]].assign(vector=list(unit), filters=passed_filters(unit, halves, passed))

    found = classes.mapInPandas(filtered, "id long, copies long, vector array<double>, filters array<long>").checkpoint()
    size = F.size("vector").alias("size")
    sizes = found.select(size, F.explode("filters").alias("filter")).groupBy("size", "filter").count().where("count > 1")
    blocks = F.ceil(F.col("count") / block).cast("int")
    dealt = (found.select("*", size, F.explode("filters").alias("filter")).join(sizes, ["size", "filter"])
             .withColumns({"own": F.pmod(F.xxhash64("id"), blocks).cast("int"), "blocks": blocks})
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"one": F.least("own", "other"), "two": F.greatest("own", "other")}))

    def compare(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        _, own, one, two = key
        return _links(part.id.to_numpy(), np.stack(part.vector.to_list()), part.copies.to_numpy(), part.filters.to_list(),
                      (part.own == one, part.own == two), own, cosine)

    linked = (dealt.select("id", "copies", "vector", "filters", "own", "size", "filter", "one", "two")
              .groupBy("size", "filter", "one", "two").applyInPandas(compare, "id long, links long, low long").checkpoint())
    joined = connected_components(linked, "id", "low").select(F.col("node").alias("id"), "component")
    named = joined.join(classes.select("id", "first").join(joined, "id").groupBy("component").agg(F.min("first").alias("lowest")), "component")
    results = (classes.join(linked.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(named, "id", "left")
               .select(F.col("vector").alias("_vector"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("lowest", "first").alias("lowest")))
    # Vectors without links of any kind take no part in the join, where they would all meet in one task.
    found = (rows.where("vector IS NOT NULL").join(results, F.col("vector") == F.col("_vector"))
             .select("vec_id", "n_links", F.coalesce("lowest", "vec_id").alias("component_id")))
    return found.unionByName(rows.where("vector IS NULL").select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                                                 F.col("vec_id").alias("component_id")))
