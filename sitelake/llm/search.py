"""Ranks documents for items of text by dense matrix products.

Only words of the items matter, so a document becomes a row of impacts over
these. Tiles of such rows are multiplied with tiles of the items' weights.
Weights and impacts are whole numbers, and a tile's sums stay below 2^53, so
products in double precision are exact and equal scores are really equal.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitelake.llm.batches import small_batches

#: Items searched for in one pass over the documents; words and documents in a tile.
ITEMS, WORDS, DOCS = 2048, 1024, 512
#: ASCII letters and digits and all other characters beyond ASCII make words; A-Z is lower-cased.
LETTERS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
NO_ID = (1 << 63) - 1


def terms(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text, in order."""
    return (text or b"").translate(LETTERS).split()


def impact(times: np.ndarray, dampening: np.ndarray) -> np.ndarray:
    """What occurrences of a word add to a document's score, below a million, before the word's weight."""
    return 1_000_000_000 * times // (1000 * times + 8 * dampening)


def weight(docs: int, having: int) -> int:
    """The weight of a word that ``having`` of ``docs`` documents hold."""
    return math.floor(1000 * math.log((2 * docs + 2) / (2 * having + 1)))


def _highest(found: pd.DataFrame, most: int) -> pd.DataFrame:
    """The ``most`` rows of each item with the highest scores; of equal ones those with the smallest id."""
    found = found.sort_values(["item", "score", "doc"], ascending=[True, False, True])
    return found[found.groupby("item").cumcount() < most]


def _counts(docs: DataFrame, words: list[bytes]) -> tuple[int, int, list[int]]:
    """Documents with a word, their words in all, and how many documents hold each of ``words``."""
    shared = docs.sparkSession.sparkContext.broadcast({w: k for k, w in enumerate(words)})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, full, total, having = shared.value, 0, 0, Counter()
        for batch in batches:
            for text in batch.text:
                found = terms(text)
                full, total = full + bool(found), total + len(found)
                having.update(number.keys() & found)
        yield pd.DataFrame([(-2, full), (-1, total), *((number[w], n) for w, n in having.items())], columns=["word", "times"])

    rows = docs.mapInPandas(count, "word long, times long").groupBy("word").agg(F.sum("times")).collect()
    found = {word: times for word, times in rows}
    return found.get(-2, 0), found.get(-1, 0), [found.get(k, 0) for k in range(len(words))]


def _search(docs: DataFrame, items: list[list[bytes]], most: int) -> DataFrame:
    """``item`` (the place in ``items``), ``doc`` and ``score`` of each task's best documents."""
    words = sorted({w for item in items for w in item})
    full, total, having = _counts(docs, words)
    number = {w: k for k, w in enumerate(words)}
    weights = np.zeros((len(words), len(items)))
    for k, item in enumerate(items):
        for w in item:
            weights[number[w], k] = weight(full, having[number[w]])
    shared = docs.sparkSession.sparkContext.broadcast((number, weights))

    def tiles(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, list[list[bytes]]]]:
        for batch in batches:
            for at in range(0, len(batch), DOCS):
                part = batch.iloc[at:at + DOCS]
                yield part.doc.to_numpy(), [terms(t) for t in part.text]

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, weights = shared.value
        best = pd.DataFrame({"item": [], "doc": [], "score": []}, dtype="int64")
        for ids, found in tiles(batches):
            rows, columns, times = [], [], []
            for row, own in enumerate(found):
                for word, n in Counter(filter(number.__contains__, own)).items():
                    rows.append(row)
                    columns.append(number[word])
                    times.append(n)
            rows, columns, times = (np.array(x, dtype=np.int64) for x in (rows, columns, times))
            dampening = np.array([10 + 90 * len(own) * full // max(total, 1) for own in found], dtype=np.int64)
            impacts = impact(times, dampening[rows])
            scores = np.zeros((len(ids), weights.shape[1]), dtype=np.int64)
            for at in range(0, len(number), WORDS):
                own = (columns >= at) & (columns < at + WORDS)
                tile = np.zeros((len(ids), min(WORDS, len(number) - at)))
                tile[rows[own], columns[own] - at] = impacts[own]
                scores += (tile @ weights[at:at + WORDS]).astype(np.int64)
            last = np.partition(scores, -most, axis=0)[-most] if len(ids) > most else np.zeros(scores.shape[1], dtype=np.int64)
            doc, item = np.nonzero((scores >= last) & (scores > 0))
            best = _highest(pd.concat([best, pd.DataFrame({"item": item, "doc": ids[doc], "score": scores[doc, item]})]), most)
        yield best

    return docs.mapInPandas(score, "item long, doc long, score long")


def rank(docs: DataFrame, items: DataFrame, most: int = 10, at_once: int = ITEMS) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the best documents for each item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``. Each item gets its ``most`` documents with the highest scores
    above 0, or all if they are fewer; of equal scores the smaller ``doc_id``
    comes first and a missing one last. Items that share an ``item_id`` are
    one with the words of all; those without words get no rows. Repeated
    documents are ranked one by one. NULL texts have no words, other columns
    are ignored.

    ``items`` are read ``at_once`` at a time, each time with a pass over all
    documents for counts and one for scores.
    """
    spark = docs.sparkSession
    small_batches(spark)
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), F.col("text").cast("binary").alias("text"))
    asked: dict[int | None, set[bytes]] = {}
    found = spark.createDataFrame([], "item_id long, doc long, score long")

    def search(asked: dict[int | None, set[bytes]]) -> DataFrame:
        ids = spark.createDataFrame(list(enumerate(asked)), "item long, item_id long")
        return _search(texts, [*asked.values()], most).join(F.broadcast(ids), "item").select("item_id", "doc", "score")

    for row in items.select(F.col("item_id").cast("long"), F.col("text").cast("binary")).orderBy("item_id").toLocalIterator():
        if row[0] not in asked and len(asked) == at_once:
            found, asked = found.unionByName(search(asked)), {}
        asked.setdefault(row[0], set()).update(terms(row[1]))
    if asked:
        found = found.unionByName(search(asked))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).select(
        "item_id", "rank", F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "score")
