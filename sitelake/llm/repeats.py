"""Removes long strings that a corpus holds more than once.

Every string of the wanted length has an anchor: the part of half its length
with the lowest fingerprint. Equal strings have equal anchors at the same
distance, so only strings whose anchors repeat need a comparison. The strings
of a text that share one anchor form a span. Spans that occur twice are
settled as a whole; others are compared string by string with the spans of the
same anchor.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelake.llm.batches import small_batches
from sitelake.session import new_run_dir

#: Strings of a text that are looked at in one go, however long the text is.
BLOCK = 1 << 16
#: The low bits of a k-gram's key that hold its place in the block, so that the first of equal ones counts.
PLACE = (1 << 20) - 1


@lru_cache(maxsize=4)
def _tables(seed: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number per byte value, and the powers of a random odd number with their inverses modulo 2^64."""
    rng = np.random.default_rng(seed)
    base = int(rng.integers(1 << 62)) * 2 + 1
    powers = [np.multiply.accumulate(np.full(size, x, dtype=np.uint64)) for x in (base, pow(base, -1, 1 << 64))]
    return rng.integers(1 << 64, size=256, dtype=np.uint64), *powers


def fingerprints(text: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice, seed: int = 1) -> np.ndarray:
    """A 64-bit fingerprint of each string of bytes ``text[start:end]``; slices stand for the places they select."""
    values, powers, inverses = _tables(seed, 1 << max(17, len(text).bit_length()))
    sums = np.zeros(len(text) + 1, dtype=np.uint64)
    np.cumsum(values[text] * powers[:len(text)], out=sums[1:])
    mixed = (sums[ends] - sums[starts]) * inverses[starts]
    return mixed ^ (mixed >> np.uint64(29))


def _lowest(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring keys."""
    padded = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:len(keys)] = keys
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = len(keys) - width + 1
    return np.minimum(behind[:starts], ahead[width - 1:width - 1 + starts])


def spans(text: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Each span's anchor and a fingerprint of the span, as signed integers, and the first and last start of its strings."""
    size = -(-length // 2)
    for at in range(0, len(text) - length + 1, BLOCK):
        part = np.frombuffer(text, dtype=np.uint8, offset=at, count=min(BLOCK + length - 1, len(text) - at))
        grams = fingerprints(part, slice(0, len(part) - size + 1), slice(size, None))
        keys = grams & np.uint64(~PLACE & (1 << 64) - 1) | np.arange(len(grams), dtype=np.uint64)
        chosen = (_lowest(keys, length - size + 1) & np.uint64(PLACE)).astype(np.int64)
        low = np.flatnonzero(np.diff(chosen, prepend=-1))
        high = np.append(low[1:], len(chosen)) - 1
        yield grams[chosen[low]].view(np.int64), fingerprints(part, low, high + length, 2).view(np.int64), low + at, high + at


def text_key(text: bytes) -> int:
    """A signed 64-bit fingerprint of a whole text."""
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)


def _remove(text: bytes, starts: np.ndarray, length: int) -> tuple[int, int, str]:
    """Bytes and runs removed with the strings at ``starts``, and the SHA-256 of what is left."""
    first = np.flatnonzero(np.diff(starts, prepend=-length - 1) > length)
    last = np.append(first[1:], len(starts)) - 1 if len(starts) else first
    digest, at, removed = hashlib.sha256(), 0, 0
    for a, b in zip(starts[first].tolist(), (starts[last] + length).tolist()):
        digest.update(text[at:a])
        removed, at = removed + b - a, b
    digest.update(text[at:])
    return removed, len(first), digest.hexdigest()


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` of every row of ``docs``.

    Every byte of a ``text`` goes that lies in a string of ``length`` UTF-8
    bytes which also starts anywhere else, in the same text or another one.
    Strings are compared as they stand in ``docs``, before anything is
    removed, by fingerprints of 96 bits. Repeated rows are texts of their own,
    so long ones go altogether. A NULL text is empty. Other columns are
    ignored; no rows give none.

    Texts are read several times instead of being copied. They are shuffled
    only if what is known about them is too large to be broadcast.
    """
    spark = docs.sparkSession
    small_batches(spark)
    folder = new_run_dir(spark, "repeats")

    def written(table: DataFrame, name: str) -> DataFrame:
        path = os.path.join(folder, name)
        table.write.parquet(path)
        return spark.read.parquet(path)

    @F.pandas_udf("long")
    def key_of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_key(t) for t in texts], dtype="int64")

    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    texts = rows.where(F.octet_length("text") >= length).select("text")

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [part[0] for text in batch.text for part in spans(text, length)]
            anchor, times = np.unique(np.concatenate(found), return_counts=True)
            yield pd.DataFrame({"anchor": anchor, "times": times})

    repeated = written(texts.mapInPandas(anchors, "anchor long, times long").groupBy("anchor").agg(F.sum("times").alias("times"))
                       .where("times > 1").select("anchor"), "anchors")

    def all_spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [(np.full(len(part[0]), text_key(text)), *part) for text in batch.text for part in spans(text, length)]
            yield pd.DataFrame(dict(zip(("key", "anchor", "span", "low", "high"), map(np.concatenate, zip(*parts)))))

    found = written(texts.mapInPandas(all_spans, "key long, anchor long, span long, low long, high long").join(repeated, "anchor"), "spans")
    classes = found.groupBy("anchor", "span").agg(F.count("*").alias("times"), F.min(F.struct("key", "low", "high")).alias("first"))
    several = classes.groupBy("anchor").agg(F.count("*").alias("spans")).where("spans > 1").select("anchor")
    compared = written(classes.join(several, "anchor").select("span", "times", "first.*").groupBy("key").agg(
        F.collect_list(F.struct("span", "times", "low", "high")).alias("spans")), "compared")

    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done = set()
        for batch in batches:
            parts = []
            for key, text, own in zip(batch.key, batch.text, batch.spans):
                for span in own if key not in done else ():
                    count = span["high"] - span["low"] + 1
                    part = np.frombuffer(text, dtype=np.uint8, offset=span["low"], count=count + length - 1)
                    one, two = (fingerprints(part, slice(0, count), slice(length, None), seed) for seed in (3, 4))
                    parts.append((one.view(np.int64), (two >> np.uint64(32)).astype(np.uint32).view(np.int32),
                                  np.full(count, span["span"]), np.arange(count), np.full(count, span["times"])))
                done.add(key)
            if parts:
                yield pd.DataFrame(dict(zip(("print", "check", "span", "place", "times"), map(np.concatenate, zip(*parts)))))

    single = written(
        texts.withColumn("key", key_of("text")).join(compared, "key")
        .mapInPandas(strings, "print long, check int, span long, place int, times long").groupBy("print", "check")
        .agg(F.sum("times").alias("times"), F.min("span").alias("span"), F.min("place").alias("place")).where("times = 1")
        .groupBy("span").agg(F.collect_list("place").alias("single")), "single")
    removed = written(found.select("key", "span", "low", "high").distinct().join(single, "span", "left").groupBy("key").agg(
        F.collect_list(F.struct("low", "high", "single")).alias("removed")), "removed")

    @F.pandas_udf("n_removed long, n_spans long, kept_sha256 string")
    def remove(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        results = []
        for text, own in zip(texts, found):
            starts = [np.zeros(0, dtype=np.int64)]
            for part in own if own is not None else ():
                here = np.arange(part["low"], part["high"] + 1)
                starts.append(here if part["single"] is None else np.delete(here, part["single"]))
            results.append(_remove(text, np.sort(np.concatenate(starts)), length))
        return pd.DataFrame(results, columns=["n_removed", "n_spans", "kept_sha256"])

    return (rows.withColumn("key", key_of("text")).join(removed, "key", "left")
            .select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), remove("text", "removed").alias("found"))
            .select("doc_id", "n_bytes", "found.*"))
