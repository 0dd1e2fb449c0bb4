"""Toxicity scores by logistic regression over hashed word n-grams and skip-grams, trained with FTRL-proximal.

FTRL-proximal gives every weight a learning rate of its own and sets those
that stay near zero to zero, so that few weights have to be sent to the tasks.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Weights are kept for this many hashed features; the last one is the constant feature.
SPACE = 1 << 20
#: Labelled rows that training takes at most; their features go to the driver.
SAMPLE_ROWS = 20_000
#: Lower-cases A-Z and turns all other ASCII characters but digits into spaces.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256))


def features(text: bytes | None) -> np.ndarray:
    """The distinct hashed words, word pairs and pairs with one word between them of a UTF-8 text, sorted."""
    words = np.array([zlib.crc32(w) for w in (text or b"").translate(_PLAIN).split()], dtype=np.uint64)
    pairs = (words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]) * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(24)
    skips = (words[:-2] * np.uint64(0x165667B19E3779F9) + words[2:]) * np.uint64(0x27D4EB2F165667C5) >> np.uint64(24)
    return np.unique(np.concatenate([words, pairs, skips]) % np.uint64(SPACE - 1)).astype(np.int32)


@dataclass(frozen=True)
class Model:
    """The non-zero weights of a logistic regression and its constant."""

    index: np.ndarray
    weight: np.ndarray
    constant: float

    def scores(self, texts: pd.Series) -> pd.Series:
        dense = np.zeros(SPACE, dtype=np.float32)
        dense[self.index] = self.weight
        margin = np.array([dense[features(t)].sum(dtype=np.float64) for t in texts], dtype=np.float64) + self.constant
        return pd.Series(1 / (1 + np.exp(-np.clip(margin, -35, 35))))


def train(rows: list[np.ndarray], labels: np.ndarray, *, epochs: int = 2, rate: float = 1.0, smooth: float = 1.0,
          l1: float = 8.0, l2: float = 1.0) -> Model:
    """Fit a model to rows of feature numbers and 0/1 labels.

    The constant starts at the labels' log-odds. Without rows it says that
    toxic texts are the rarer ones.
    """
    z, n = np.zeros(SPACE), np.zeros(SPACE)
    toxic = float(labels.sum())
    constant = float(np.log((toxic + 1) / (len(labels) - toxic + 2)))
    order = np.random.default_rng(0)

    def weights(at: np.ndarray) -> np.ndarray:
        pull = z[at]
        return np.where(np.abs(pull) <= l1, 0.0, -(pull - np.sign(pull) * l1) / ((smooth + np.sqrt(n[at])) / rate + l2))

    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            at = rows[k]
            now = weights(at)
            error = 1 / (1 + np.exp(-np.clip(now.sum() + constant, -35, 35))) - labels[k]
            z[at] += error - (np.sqrt(n[at] + error * error) - np.sqrt(n[at])) / rate * now
            n[at] += error * error
    index = np.flatnonzero(np.abs(z) > l1)
    return Model(index.astype(np.int32), weights(index).astype(np.float32), constant)


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """Train on the texts of ``docs`` by the ``toxic`` column of ``labels``, joined on ``doc_id``.

    At most ``sample_rows`` labelled rows are used, chosen by a hash of
    ``doc_id``. Rows without a label or document are ignored.
    """
    hashed = F.pandas_udf(lambda texts: pd.Series([features(t) for t in texts]), "array<int>")
    chosen = (labels.where("toxic IN (0, 1)").select(F.col("doc_id").alias("_doc"), "toxic")
              .orderBy(F.xxhash64("_doc"), "_doc").limit(sample_rows))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_doc"))
            .select("doc_id", "toxic", hashed(F.col("text").cast("binary")).alias("features")).toArrow()
            .sort_by("doc_id").combine_chunks())
    numbers = rows["features"].combine_chunks()
    bounds = numbers.offsets.to_numpy()
    flat = numbers.values.to_numpy()
    return train([flat[a:b] for a, b in zip(bounds[:-1], bounds[1:])], rows["toxic"].to_numpy().astype(np.float64))


def score(text: Column, model: Model) -> Column:
    """How likely a text is toxic, from 0 to 1. NULL and empty texts get the constant's score."""
    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return model.scores(texts)

    return scores(text.cast("binary"))


def drop_toxic(docs: DataFrame, model: Model, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``limit``."""
    return docs.where(score(F.col("text"), model) < limit)
