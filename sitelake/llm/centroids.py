"""Clusters whole-number vectors around centroids, with dictionaries of their parts.

Vectors are cut into blocks of a few dimensions. Among many vectors a block
takes few distinct values, so each value gets a code and a vector is stored as
its codes. A round computes the distance of each distinct value to each
centroid once; a vector's distance is the sum over its codes. Nothing is
rounded, so all results are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelake.session import ensure_checkpoint_dir

#: Dimensions of a block, and vectors that share dictionaries.
BLOCK, GROUP = 2, 1 << 15
#: Components must be smaller than this, so that squared distances fit 64 bits in up to 1024 dimensions.
LIMIT = 1 << 25


def _encode(vectors: np.ndarray, block: int) -> tuple[list[bytes], list[bytes]]:
    """Per block of dimensions the distinct values of ``vectors``, and the place of each vector's value among them."""
    values, codes = [], []
    for at in range(0, vectors.shape[1], block):
        part = np.ascontiguousarray(vectors[:, at:at + block])
        distinct, code = np.unique(part, axis=0, return_inverse=True)
        values.append(distinct.astype("<i4").tobytes())
        codes.append(code.astype("<u2").tobytes())
    return values, codes


class Group:
    """Vectors that are stored together: a dictionary and codes for each block."""

    def __init__(self, values: list[bytes], codes: list[bytes], dims: int, block: int) -> None:
        widths = [min(block, dims - at) for at in range(0, dims, block)]
        self.values = [np.frombuffer(v, dtype="<i4").reshape(-1, w).astype(np.int64) for v, w in zip(values, widths)]
        self.codes = [np.frombuffer(c, dtype="<u2") for c in codes]

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid, the first of equally near ones, and the squared distance."""
        distances, at = 0, 0
        for values, codes in zip(self.values, self.codes):
            own = centroids[:, at:at + values.shape[1]]
            table = sum((values[:, k, None] - own[:, k]) ** 2 for k in range(values.shape[1]))
            distances, at = distances + table[codes], at + values.shape[1]
        cluster = distances.argmin(axis=1)
        return cluster, distances[np.arange(len(cluster)), cluster]

    def sums(self, cluster: np.ndarray, count: int) -> np.ndarray:
        """The sum of the vectors of each cluster, from how often it has each code."""
        found = []
        for values, codes in zip(self.values, self.codes):
            times = np.bincount(cluster * len(values) + codes, minlength=count * len(values)).reshape(count, len(values))
            found.append(times @ values)
        return np.concatenate(found, axis=1)


def whole_numbers(vector: Column, dims: int, scale: int) -> Column:
    """``floor(scale * x)`` of each component; NULL unless there are ``dims`` of them, all finite."""
    values = vector.cast("array<double>")
    good = (F.size(vector) == dims) & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(good, F.transform(values, lambda x: F.floor(x * F.lit(float(scale)))))


def cluster(table: DataFrame, dims: int, scale: int = 256, count: int = 40, rounds: int = 5, seed: str = "2",
            block: int = BLOCK, group: int = GROUP) -> DataFrame:
    """``vec_id``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256`` of each vector.

    ``table`` has ``vec_id`` and ``embedding``. Vectors count as the whole
    numbers ``floor(scale * x)``; those that are NULL, have not ``dims``
    components, or hold a NULL, NaN or infinity get no row, and components
    beyond :data:`LIMIT` are refused. The first centroids are the ``count``
    vectors whose ``seed:vec_id`` has the smallest SHA-256 (all vectors, if
    they are fewer; of equal ids the smaller vector comes first, and a missing
    id is an empty text). Each round assigns all vectors to the nearest
    centroid, of equally near ones the first, and moves each centroid to the
    floor of its vectors' mean; one without vectors stays. Distances are
    squared, inertias their sums. Repeated rows count one by one. Other
    columns are ignored; no vectors give no rows.
    """
    spark = table.sparkSession
    ensure_checkpoint_dir(spark)
    vectors = table.select("vec_id", whole_numbers(F.col("embedding"), dims, scale).alias("vector")).where("vector IS NOT NULL")
    by_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    centroids = np.array([r.vector for r in vectors.orderBy(by_hash, "vector").limit(count).collect()], dtype=np.int64).reshape(-1, dims)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, rows, size = [], [], 0

        def stored() -> pd.DataFrame:
            both = np.concatenate(rows)
            if np.abs(both).max() >= LIMIT:
                raise ValueError(f"components must be smaller than {LIMIT} after scaling")
            values, codes = _encode(both, block)
            return pd.DataFrame({"ids": [np.concatenate(ids)], "values": [values], "codes": [codes]})

        for batch in batches:
            for at in range(0, len(batch), group):
                part = batch.iloc[at:at + group]
                if size + len(part) > group:
                    yield stored()
                    ids, rows, size = [], [], 0
                ids.append(part.id.to_numpy(dtype=object))
                rows.append(np.stack(part.vector.to_list()))
                size += len(part)
        if size:
            yield stored()

    groups = (vectors.select(F.col("vec_id").cast("string").alias("id"), "vector")
              .mapInPandas(encode, "ids array<string>, values array<binary>, codes array<binary>").checkpoint())

    def move(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for values, codes in zip(batch["values"], batch.codes):
                own = Group(values, codes, dims, block)
                nearest, _ = own.nearest(centroids)
                yield pd.DataFrame({"cluster": range(len(centroids)), "size": np.bincount(nearest, minlength=len(centroids)),
                                    "sums": list(own.sums(nearest, len(centroids)))})

    for _ in range(rounds if len(centroids) else 0):
        sums = (groups.mapInPandas(move, "cluster int, size long, sums array<long>")
                .select("cluster", "size", F.posexplode("sums").alias("at", "sum")).groupBy("cluster", "at")
                .agg(F.sum("size").alias("size"), F.sum(F.col("sum").cast("decimal(38,0)")).alias("sum")).where("size > 0").collect())
        centroids = centroids.copy()
        for row in sums:
            centroids[row.cluster, row["at"]] = int(row["sum"]) // row["size"]

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, values, codes in zip(batch.ids, batch["values"], batch.codes):
                nearest, distance = Group(values, codes, dims, block).nearest(centroids)
                yield pd.DataFrame({"id": ids, "cluster": nearest, "distance": distance})

    assigned = groups.mapInPandas(assign, "id string, cluster int, distance long").checkpoint()
    inertias = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    known = spark.createDataFrame(
        [(k, inertias[k], sum(inertias.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
         for k, c in enumerate(centroids.tolist()) if k in inertias],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(known), "cluster").select(
        F.col("id").cast(table.schema["vec_id"].dataType).alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
        "centroid_sha256")
