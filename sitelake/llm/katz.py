"""A Katz backoff model of word pairs: trained on a corpus, stored as tables, and applied to whole texts.

A pair that training saw has its Good-Turing discounted share of the first
word's count. The mass that is left goes to all other words in proportion to
their own chances, which makes the chances after each word add up to one.

The log-chance of a text is a sum over its words and pairs. The model has one
value for each; texts and model meet in buckets of pairs.

The most frequent words have small numbers, given by falling count, and the
others 63-bit hashes. Sorted by these, pairs take two to three bytes each, in
which form tasks exchange them.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from sitelake.session import new_run_dir

#: Counts up to this one are discounted.
LARGEST = 5
#: At most this many words have numbers; all tasks know these words.
NUMBERED = 1 << 19
#: At most this many of the most frequent pairs are known to all tasks; others are looked up in their bucket.
FREQUENT = 1 << 18
#: Tokens that a task combines before it hands on counts.
CHUNK = 1 << 19
#: There is a bucket for each so many tokens.
BUCKET = 1 << 21
#: The pairs of words with this count or more are spread over all buckets.
HOT = 1 << 16
#: Row numbers that differ only in this many low bits belong to one block of texts, whose sums are added up together.
BLOCK_BITS = 17


class WordKeys(dict):
    """A negative 64-bit key for each word, computed once."""

    def __missing__(self, word: bytes) -> int:
        key = self[word] = (xxhash.xxh3_64_intdigest(word) | 1 << 63) - (1 << 64)
        return key


def token_keys(text: bytes | None, known: WordKeys | None = None) -> np.ndarray:
    """A negative 64-bit key for each word of a UTF-8 text, A-Z lower-cased, and for its end."""
    words = (text or b"").lower().split()
    words.append(b"")
    return np.fromiter(map((WordKeys() if known is None else known).__getitem__, words), dtype=np.int64, count=len(words))


END = token_keys(None)
#: Stands for the second word where a word is looked up alone.
ALONE = np.int64(1 << 62)


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A 64-bit key for each pair of words."""
    mixed = (first.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ second.view(np.uint64)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed ^ (mixed >> np.uint64(32))).view(np.int64)


@dataclass(frozen=True)
class Numbers:
    """The keys of the numbered words in order, their numbers, how many words are hot, and how many buckets there are."""

    keys: np.ndarray
    numbers: np.ndarray
    hot: int
    buckets: int

    @cached_property
    def places(self) -> pd.Index:
        """Finds keys by their hash."""
        return pd.Index(self.keys)

    def of(self, keys: np.ndarray) -> np.ndarray:
        """The numbers of words; those without one keep their key."""
        if not len(self.keys):
            return keys
        at = self.places.get_indexer(keys)
        return np.where(at >= 0, self.numbers[at], keys)

    def bucket(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The bucket of each pair: that of its first word unless this is hot."""
        hot = (first >= 0) & (first < self.hot)
        keys = pair_keys(first, np.where(hot, second, 0))
        return (keys.view(np.uint64) % np.uint64(self.buckets)).astype(np.int64)


def pack(*columns: np.ndarray) -> bytes:
    """Integer columns of one length as compressed bytes; short if the first is sorted and values are small."""
    table = np.stack(columns).astype(np.int64)
    table[0] = np.diff(table[0], prepend=0)
    return zstandard.compress(table.view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1).tobytes(), 1)


def unpack(packed: bytes | pa.Buffer, columns: int) -> np.ndarray:
    """The columns that :func:`pack` got."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(columns, 8, -1)
    table = planes.transpose(0, 2, 1).copy().view(np.int64)[..., 0]
    table[0] = np.cumsum(table[0])
    return table


def combine(times: np.ndarray | None, *columns: np.ndarray) -> list[np.ndarray]:
    """The distinct rows of ``columns``, sorted, and the sum of ``times`` of each, or how often each occurs."""
    if not len(columns[0]):
        return [*columns, np.zeros(0, dtype=np.int64)]
    bits = [int(c.max()).bit_length() for c in columns]
    fused = sum(bits) < 64 and min(c.min() for c in columns) >= 0
    if fused:
        key = columns[0]
        for column, width in zip(columns[1:], bits[1:]):
            key = key << width | column
        columns = [key]
    if fused and times is None:
        columns = [np.sort(key)]
    else:
        order = np.argsort(key) if fused else np.lexsort(columns[::-1])
        columns = [c[order] for c in columns]
        times = None if times is None else times[order]
    new = np.ones(len(columns[0]), dtype=bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    starts = np.flatnonzero(new)
    sums = np.diff(starts, append=len(new)) if times is None else np.add.reduceat(times, starts)
    found = [c[starts] for c in columns]
    if fused:
        ends = np.cumsum(bits[::-1])[::-1]
        found = [found[0] >> (end - width) & ((1 << width) - 1) for end, width in zip(ends.tolist(), bits)]
    return [*found, sums]


def _numbered(pairs: np.ndarray) -> bool:
    """Whether packed pairs are of numbered words; pairs that are packed together are alike in this."""
    return bool(pairs.shape[1]) and pairs[0, 0] >= 0 and pairs[1, 0] >= 0


def _number_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One integer for each pair of numbered words, in the order of the pairs."""
    return first << 32 | second


def _sum_pairs(packed: Iterable[bytes]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """``first``, ``second`` and the summed counts of packed pairs: those of numbered words, and the others.

    Pairs of numbered words are most of a bucket. Each is held as one integer.
    """
    keys, counts, others = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int32)], [np.zeros((3, 0), dtype=np.int64)]
    for pairs in (unpack(p, 3) for p in packed):
        if _numbered(pairs):
            keys.append(_number_keys(pairs[0], pairs[1]))
            counts.append(pairs[2].astype(np.int32))
        else:
            others.append(pairs)
    first, second, times = np.concatenate(others, axis=1)
    rest = combine(times, first, second)
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    del order
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    keys, sums = keys[starts], np.add.reduceat(counts, starts, dtype=np.int64) if len(starts) else np.zeros(0, dtype=np.int64)
    return [keys >> 32, keys & 0xFFFFFFFF, sums], rest


def _by_bucket(bucket: np.ndarray, *columns: np.ndarray) -> pd.DataFrame:
    """Rows sorted by ``bucket``, packed into one row for each."""
    found, starts = np.unique(bucket, return_index=True)
    ends = [*starts[1:], len(bucket)]
    return pd.DataFrame({"bucket": found, "packed": [pack(*(c[a:b] for c in columns)) for a, b in zip(starts, ends)]})


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list, list[np.ndarray]]]:
    """The other columns and the token keys of texts, the last column, in chunks of about :data:`CHUNK` tokens."""
    ids, keys, size, known = [], [], 0, WordKeys()
    for batch in batches:
        for *others, text in zip(*(batch[c] for c in batch)):
            ids.append(others)
            keys.append(token_keys(text, known))
            size += len(keys[-1])
            if size >= CHUNK:
                known.clear()
                yield ids, keys
                ids, keys, size = [], [], 0
    if ids:
        yield ids, keys


def _pairs_of(keys: list[np.ndarray], tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in ``tokens``, all texts' tokens in a row, where a pair begins, and the number of its text."""
    lengths = np.array([len(k) for k in keys])
    last = np.zeros(len(tokens), dtype=bool)
    last[np.cumsum(lengths) - 1] = True
    return np.flatnonzero(~last), np.repeat(np.arange(len(keys)), lengths - 1)


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for _, keys in _chunks(batches):
        word, times = np.unique(np.concatenate(keys), return_counts=True)
        yield pd.DataFrame({"word": word, "times": times})


def discounts(counts: dict[int, int]) -> dict[int, float]:
    """Good-Turing discounts for the counts up to :data:`LARGEST`, by how many n-grams have each count.

    Where these give none between 0 and 1, a count loses a half.
    """
    found = {}
    rest = (LARGEST + 1) * counts.get(LARGEST + 1, 0) / max(counts.get(1, 0), 1)
    for r in range(1, LARGEST + 1):
        usual = (r + 1) * counts.get(r + 1, 0) / max(r * counts.get(r, 0), 1)
        value = (usual - rest) / (1 - rest) if rest != 1 else 0.0
        found[r] = value if 0 < value < 1 else (r - 0.5) / r
    return found


def _discounted(count: Column, by: dict[int, float]) -> Column:
    """A count times its discount."""
    factor = F.lit(1.0)
    for r, value in by.items():
        factor = F.when(count == r, value).otherwise(factor)
    return count * factor


def _discounted_array(count: np.ndarray, by: dict[int, float]) -> np.ndarray:
    """Counts times their discounts."""
    return count * np.array([1.0, *(by[r] for r in range(1, LARGEST + 1)), 1.0])[np.minimum(count, LARGEST + 1)]


@dataclass(frozen=True)
class Model:
    """The stored tables ``words``, with log10 values, and ``counts`` of pairs, and what all tasks need to know.

    ``counts`` has a row for each pair with a word that has no number. All other
    pairs of a bucket are in one row, or in several of :data:`CHUNK` pairs.
    """

    words: DataFrame
    counts: DataFrame
    discounts: dict[int, float]
    numbers: Numbers
    tokens: int
    distinct: int
    unknown: float
    lengths: list[int]

    def numbered_pairs(self, least: int = 1) -> DataFrame:
        """``word``, ``next`` and ``count`` of the pairs of numbered words with this count or more."""
        def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for packed in batch.packed:
                    pairs = unpack(packed, 3)
                    yield pd.DataFrame(dict(zip(("word", "next", "count"), pairs[:, pairs[2] >= least])))

        return self.counts.where("packed IS NOT NULL").select("packed").mapInPandas(rows, "word long, next long, count long")

    def other_pairs(self) -> DataFrame:
        """``word``, ``next`` and ``count`` of the pairs with a word that has no number."""
        return self.counts.where("packed IS NULL").select("word", "next", "count")

    def gains(self, pairs: DataFrame) -> DataFrame:
        """Add ``gain`` to pairs: what each adds to the log-chance of its words."""
        of_first = self.words.select("word", "total", "backoff")
        both = _with_word(_with_word(pairs, "word", of_first), "next", self.words.select("word", "chance"))
        share = F.log10(_discounted(F.col("count"), self.discounts) / F.col("total"))
        return both.select("word", "next", "count", (share - F.col("backoff") - F.col("chance")).cast("float").alias("gain"))

    @property
    def pairs(self) -> DataFrame:
        """``word``, ``next``, ``count`` and ``gain`` of all pairs."""
        return self.gains(self.numbered_pairs().unionByName(self.other_pairs()))


def _with_word(table: DataFrame, column: str, words: DataFrame) -> DataFrame:
    """Add what ``words`` has on the word in ``column``. Numbered words, at most :data:`NUMBERED`, are broadcast."""
    words = words.withColumnRenamed("word", column)
    numbered = F.col(column) >= 0
    return table.where(numbered).join(F.broadcast(words.where(numbered)), column).unionByName(
        table.where(~numbered).join(words.where(~numbered), column))


def number_of(word: Column, numbers: Broadcast) -> Column:
    """The numbers of words by their keys; those without one keep their key.

    Spark would call a deterministic function once more for a filter on its
    result, in a second Python worker a task.
    """
    return F.pandas_udf(lambda keys: pd.Series(numbers.value.of(keys.to_numpy(np.int64))), "long").asNondeterministic()(word)


def _least(sizes: list[int], limit: int) -> int:
    """The smallest power of two for which at most ``limit`` counts are as high, given how many have each bit length less one."""
    above = np.cumsum(sizes[::-1])[::-1]
    return 1 << int((above > limit).sum())


def train(docs: DataFrame, numbered: int = NUMBERED) -> Model:
    """Learn from the ``text`` of all rows of ``docs``; NULL and empty texts have an end alone.

    The counts and the model are written to a new folder of the shared work
    root. Without rows every word is unknown.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "katz")
    texts = docs.select(F.col("text").cast("binary").alias("text"))
    sizes = [F.count_if(F.col("count") == r).alias(str(r)) for r in range(1, LARGEST + 2)]

    def stored(table: DataFrame, name: str) -> DataFrame:
        path = os.path.join(folder, name)
        table.write.option("compression", "zstd").parquet(path)
        return spark.read.parquet(path)

    seen = Observation()
    words = stored(texts.mapInPandas(_count_words, "word long, times long").groupBy("word").agg(F.sum("times").alias("count")).observe(
        seen, *sizes, *(F.count_if(F.floor(F.log2("count")) == k).alias(f"length{k}") for k in range(63)),
        F.count("*").alias("distinct"), F.coalesce(F.sum("count"), F.lit(0)).alias("tokens")), "word-counts")
    of_words = seen.get
    by_word = discounts({r: of_words[str(r)] for r in range(1, LARGEST + 2)})
    least = _least([of_words[f"length{k}"] for k in range(63)], numbered)
    top = words.where(F.col("count") >= least).toArrow().to_pandas().sort_values(["count", "word"], ascending=[False, True])
    order = np.argsort(top.word.to_numpy())
    numbers = Numbers(top.word.to_numpy()[order], order.astype(np.int64), int((top["count"] >= HOT).sum()), 1 + of_words["tokens"] // BUCKET)
    shared = spark.sparkContext.broadcast(numbers)
    top_chances = spark.sparkContext.broadcast(_discounted_array(top["count"].to_numpy(np.int64), by_word) / (of_words["tokens"] + 1))

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, keys in _chunks(batches):
            tokens = shared.value.of(np.concatenate(keys))
            at, _ = _pairs_of(keys, tokens)
            first, second = tokens[at], tokens[at + 1]
            numbered = (first >= 0) & (second >= 0)
            for part in (numbered, ~numbered):
                yield _by_bucket(*combine(None, shared.value.bucket(first[part], second[part]), first[part], second[part]))

    def merge(bucket: pd.DataFrame) -> pd.DataFrame:
        top, rest = _sum_pairs(bucket.packed)
        of_count = np.bincount(np.minimum(np.append(top[2], rest[2]), LARGEST + 2), minlength=LARGEST + 3)[:LARGEST + 2]
        lengths = np.bincount(np.log2(top[2]).astype(np.int64), minlength=63)
        parts = [pack(*(c[at:at + CHUNK] for c in top)) for at in range(0, max(len(top[0]), 1), CHUNK)]
        packed = pd.DataFrame({"bucket": bucket.bucket.iloc[0], "packed": parts, "sizes": [[*of_count, *lengths], *[None] * (len(parts) - 1)],
                               "word": 0, "next": 0, "count": 0})
        return pd.concat([packed, pd.DataFrame(dict(zip(("word", "next", "count"), rest))).assign(
            bucket=bucket.bucket.iloc[0], packed=None, sizes=None)[list(packed)]])

    pairs = stored(texts.mapInPandas(split, "bucket long, packed binary").repartition(numbers.buckets, "bucket").groupBy("bucket")
                   .applyInPandas(merge, "bucket long, packed binary, sizes array<long>, word long, next long, count long"), "pair-counts")
    of_pairs = {r.pos: r.n for r in pairs.select(F.posexplode("sizes")).groupBy("pos").agg(F.sum("col").alias("n")).collect()}
    by_pair = discounts({r: of_pairs.get(r, 0) for r in range(1, LARGEST + 2)})

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for packed in batch.packed:
                first, second, times = unpack(packed, 3)
                starts = np.flatnonzero(np.diff(first, prepend=-1))
                if len(starts):
                    yield pd.DataFrame({"word": first[starts], "kept": np.add.reduceat(_discounted_array(times, by_pair), starts),
                                        "covered": np.add.reduceat(top_chances.value[second], starts)})

    chances = words.select(number_of(F.col("word"), shared).alias("word"), "count", (_discounted(F.col("count"), by_word) / (of_words["tokens"] + 1)).alias("chance"))
    unknown = 1 - (words.agg(F.sum(_discounted(F.col("count"), by_word) / (of_words["tokens"] + 1))).first()[0] or 0.0)

    model = Model(words, pairs, by_pair, numbers, of_words["tokens"], of_words["distinct"], float(np.log10(unknown)),
                  [of_pairs.get(LARGEST + 2 + k, 0) for k in range(63)])
    others = _with_word(model.other_pairs(), "next", chances.select("word", "chance")).select(
        "word", _discounted(F.col("count"), by_pair).alias("kept"), F.col("chance").alias("covered"))
    seen = (pairs.where("packed IS NOT NULL").select("packed").mapInPandas(follow, "word long, kept double, covered double")
            .unionByName(others).groupBy("word").agg(F.sum("kept").alias("kept"), F.sum("covered").alias("covered")))
    spare = F.col("count") - F.coalesce("kept", F.lit(0.0))
    contexts = chances.join(seen, "word", "left").withColumn("total", F.when(spare > 1e-6, F.col("count")).otherwise(F.col("count") + 1))
    backoff = (F.col("total") - F.coalesce("kept", F.lit(0.0))) / F.col("total") / (1 - F.coalesce("covered", F.lit(0.0)))
    words = stored(contexts.select("word", "count", "total", F.log10("chance").alias("chance"),
                                   F.when(F.col("word") == int(numbers.of(END)[0]), 0.0).otherwise(F.log10(backoff)).alias("backoff")), "words")
    return replace(model, words=words)


def partial_scores(docs: DataFrame, model: Model, frequent: int = FREQUENT) -> DataFrame:
    """A row for each row of ``docs``, with the sums over what all tasks know, and ``packed`` sums from the buckets.

    A bucket packs what it adds to the texts of a block into one row, however
    many texts these are. Its ``row`` is the first number of the block.
    """
    spark = docs.sparkSession
    value = F.col("chance") + F.col("backoff")
    top = model.words.where("word >= 0").select("word", "count", "total", "chance", "backoff").toArrow().to_pandas().sort_values("word")
    best = model.gains(model.numbered_pairs(_least(model.lengths, frequent))).toArrow().to_pandas()
    best_pairs = _number_keys(best.word.to_numpy(np.int64), best.next.to_numpy(np.int64))
    shared = spark.sparkContext.broadcast((model.numbers, *(top[c].to_numpy() for c in top.columns[1:]), best_pairs, best.gain.to_numpy(np.float64)))
    # Tasks that look pairs up need no more than this.
    of_first = spark.sparkContext.broadcast(tuple(top[c].to_numpy() for c in ("total", "chance", "backoff")))
    by_pair = model.discounts
    unknown = model.unknown
    sums = ["packed", "row", "doc_id", "tokens", "known", "base", "value"]

    def look_up(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(table, keys), max(len(table) - 1, 0))
        return at, table[at] == keys if len(table) else np.zeros(len(keys), dtype=bool)

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers, count, _, chance, backoff, pair, gain = shared.value
        word_base, word_value, frequent_pairs = np.log10(count + 1), chance + backoff, pd.Index(pair)
        for ids, keys in _chunks(batches):
            rows, lengths = np.array([row for row, _ in ids], dtype=np.int64), np.array([len(k) for k in keys])
            tokens = numbers.of(np.concatenate(keys))
            text, has = np.repeat(np.arange(len(rows)), lengths), tokens >= 0
            places, of_pair = _pairs_of(keys, tokens)
            first, second = tokens[places], tokens[places + 1]
            at = frequent_pairs.get_indexer(np.where((first >= 0) & (second >= 0), _number_keys(first, second), -1))
            common = at >= 0
            total = np.bincount(text[has], word_value[tokens[has]], len(rows)) + np.bincount(of_pair[common], gain[at[common]], len(rows))
            yield pd.DataFrame({"bucket": rows % numbers.buckets, "packed": None, "row": rows, "doc_id": [doc for _, doc in ids], "tokens": lengths,
                                "known": np.bincount(text[has], minlength=len(rows)),
                                "base": np.bincount(text[has], word_base[tokens[has]], len(rows)), "value": total})
            first, second = np.append(first[~common], tokens[~has]), np.append(second[~common], np.full((~has).sum(), ALONE))
            text, numbered = np.append(of_pair[~common], text[~has]), (first >= 0) & (second >= 0)
            for part in (numbered, ~numbered):
                bucket, one, two, of, times = combine(None, numbers.bucket(first[part], second[part]), first[part], second[part], text[part])
                yield _by_bucket(bucket, one, two, rows[of], times).assign(row=0, doc_id=None, tokens=0, known=0, base=0.0, value=0.0)

    def offer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            first, second, count, gain = (c.to_numpy() for c in pa.Table.from_batches(held).columns)
            bucket = shared.value[0].bucket(first, second)
            order = np.argsort(bucket, kind="stable")
            columns = (first, second, count, gain.view(np.int32))
            return pa.RecordBatch.from_pandas(_by_bucket(bucket[order], *(c[order] for c in columns)), preserve_index=False)

        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= CHUNK:
                yield packed(held)
                held, size = [], 0
        if size:
            yield packed(held)

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        total, chance, backoff = of_first.value
        numbered, others = [(np.zeros(0, dtype=np.int64), np.zeros(0))], [np.zeros((3, 0), dtype=np.int64)]
        for packed, has_gain in zip(known["packed"], known["has_gain"].to_pylist()):
            first, second, count, *gain = unpack(packed.as_buffer(), 4 if has_gain else 3)
            if has_gain:
                others.append(np.stack([pair_keys(first, second), count, *gain]))
            else:
                numbered.append((_number_keys(first, second), np.log10(_discounted_array(count, by_pair) / total[first]) - backoff[first] - chance[second]))
        # Each part is sorted, and no two overlap.
        pairs, gains = map(np.concatenate, zip(*sorted(numbered, key=lambda part: part[0][:1].tolist())))
        others = np.concatenate(others, axis=1)
        grams, count, gain = others[:, np.argsort(others[0])]
        gain = gain.astype(np.int32).view(np.float32)
        found = [(np.zeros(0, dtype=np.int64), *np.zeros((3, 0)))]
        for packed in asked["packed"].drop_null():
            table = unpack(packed.as_buffer(), 4)
            first, second, row, times = table
            # The texts of a chunk have neighbouring row numbers.
            start = int(row.min())
            text, size = row - start, int(row.max()) - start + 1
            if _numbered(table):
                at, has = look_up(pairs, _number_keys(first, second))
                known_words, base = np.zeros((2, size))
                value = np.bincount(text[has], times[has] * gains[at[has]], size)
            else:
                at, has = look_up(grams, pair_keys(first, second))
                worth = np.where(second == ALONE, unknown, 0.0)
                worth[has] = gain[at[has]]
                word = (second == ALONE) & has
                known_words = np.bincount(text[word], times[word], size)
                base = np.bincount(text[word], times[word] * np.log10(count[at[word]] + 1), size)
                value = np.bincount(text, times * worth, size)
            some = np.flatnonzero((value != 0) | (known_words != 0))
            found.append((some + start, known_words[some], base[some], value[some]))
        rows, *parts = map(np.concatenate, zip(*found))
        rows, of = np.unique(rows, return_inverse=True)
        added = _by_bucket(rows >> BLOCK_BITS, rows, *(np.bincount(of, part, len(rows)).view(np.int64) for part in parts))
        added = pa.table({"packed": pa.array(added.packed, pa.binary()), "row": pa.array(added.bucket.to_numpy(np.int64) << BLOCK_BITS)})
        return pa.concat_tables([asked.filter(asked["packed"].is_null()).select(sums), added], promote_options="default").select(sums)

    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("string"), F.col("text").cast("binary").alias("text"))
    schema = "packed binary, row long, doc_id string, tokens long, known long, base double, value double"
    asked = texts.mapInPandas(ask, f"bucket long, {schema}")
    grams = model.gains(model.other_pairs()).unionByName(model.words.where("word < 0").select(
        "word", F.lit(int(ALONE)).alias("next"), "count", value.cast("float").alias("gain")))
    known = grams.mapInArrow(offer, "bucket long, packed binary").withColumn("has_gain", F.lit(True)).unionByName(
        model.counts.where("packed IS NOT NULL").select("bucket", "packed", F.lit(False).alias("has_gain")))
    buckets = model.numbers.buckets
    return (asked.repartition(buckets, "bucket").groupBy("bucket").cogroup(known.repartition(buckets, "bucket").groupBy("bucket"))
            .applyInArrow(answer, schema))


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of a block's texts with all sums that :func:`partial_scores` has on them."""
    texts, sums = [], np.zeros((3, 1 << BLOCK_BITS))
    for batch in batches:
        texts.append(batch.filter(batch["packed"].is_null()).drop_columns("packed"))
        for packed in batch["packed"].drop_null():
            rows, *parts = unpack(packed.as_buffer(), 4)
            sums[:, rows % (1 << BLOCK_BITS)] += np.stack(parts).view(np.float64)
    for batch in texts:
        known, base, value = sums[:, batch["row"].to_numpy() % (1 << BLOCK_BITS)]
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"], "n_tokens": batch["tokens"], "n_known": batch["known"].to_numpy() + known.astype(np.int64),
            "base_score": batch["base"].to_numpy() + base, "score": batch["value"].to_numpy() + value})


def score(docs: DataFrame, model: Model, frequent: int = FREQUENT) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of every row of ``docs``.

    ``score`` is the model's log10 chance of the whole text. ``base_score``
    gives each word its count plus one instead. NULL and empty texts have an
    end alone; repeated rows are scored one by one.
    """
    base = float(np.log10(model.tokens + model.distinct + 1))
    return (partial_scores(docs, model, frequent).groupBy(F.shiftright("row", BLOCK_BITS).alias("block"))
            .applyInArrow(_add_up, "doc_id string, n_tokens long, n_known long, base_score double, score double")
            .withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
            .withColumn("base_score", F.col("base_score") - base * F.col("n_tokens")))
