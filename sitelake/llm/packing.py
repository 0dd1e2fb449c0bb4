"""Packs items into as few sequences as possible by a configuration linear program.

A configuration is a multiset of lengths that fits one sequence. The program
asks how often to use each, so that the configurations hold every length as
often as it occurs and are few. It depends on the histogram of lengths alone,
which has at most ``capacity`` entries however many items there are.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from sitelake.llm.tokens import token_pieces
from sitelake.session import new_run_dir

#: Rounds of multiplicative weights, and how far one round moves a weight whose length it covers twice.
ROUNDS, RATE = 120, 0.1


def _price(lengths: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """For each length, the most valuable configuration that contains it, as a row of how often it has each length.

    Dynamic programming over the room in a sequence: ``best[c]`` is the value
    of the best configuration of at most ``c`` tokens and ``last[c]`` one of
    its lengths, or -1 where the last token stays free.
    """
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if k := fitting[room]:
            worth = best[room - lengths[:k]] + values[:k]
            pick = int(worth.argmax())
            if worth[pick] > best[room]:
                best[room], last[room] = worth[pick], pick
    rows = np.arange(len(lengths))
    found = np.eye(len(lengths), dtype=np.int64)
    room = capacity - lengths
    while (room > 0).any():
        pick = np.where(room > 0, last[np.maximum(room, 0)], -1)
        has = pick >= 0
        found[rows[has], pick[has]] += 1
        room = room - np.where(has, lengths[pick], 1)
    return found


def solve(lengths: np.ndarray, counts: np.ndarray, capacity: int, rounds: int = ROUNDS) -> Counter:
    """A fractional solution: how often to use each configuration, a tuple of (length, times) pairs.

    Each length has a weight, at first its share of a sequence. In each round
    every length gets the best configuration that contains it; lengths that
    these cover too often lose weight and the others gain. The solution is
    the average of the second half of the rounds.
    """
    used: Counter = Counter()
    weights = lengths / capacity
    share = counts * (int(lengths @ counts) / capacity / counts.sum())
    for turn in range(rounds):
        found = _price(lengths, weights, capacity)
        excess = np.clip(share @ found / counts - 1, -1, 20)
        weights = weights * np.exp(-RATE / (1 + turn / 10) * excess)
        if turn >= rounds // 2:
            for row, times in zip(found, share):
                has = np.flatnonzero(row)
                used[tuple(zip(lengths[has].tolist(), row[has].tolist()))] += times / (rounds - rounds // 2)
    return used


class _Plan:
    """Where the items of each length go: runs of items, one per sequence at the same offset."""

    def __init__(self, counts: dict[int, int], capacity: int) -> None:
        self.left, self.capacity, self.sequences = dict(counts), capacity, 0
        self.runs: dict[int, list[tuple[int, int, int]]] = defaultdict(list)

    def put(self, length: int, times: int, sequence: int, offset: int) -> None:
        self.runs[length].append((times, sequence, offset))
        self.left[length] -= times

    def use(self, configuration: tuple[tuple[int, int], ...], times: int) -> None:
        """Fill ``times`` new sequences by a configuration, or as many as the items left allow."""
        times = min(times, *(self.left[length] // n for length, n in configuration))
        if times > 0:
            offset = 0
            for length, n in configuration:
                for _ in range(n):
                    self.put(length, times, self.sequences, offset)
                    offset += length
            self.sequences += times

    def best_fit(self) -> None:
        """Put the items left, longest first, into the fullest sequences that have room."""
        room: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for length in sorted(self.left, reverse=True):
            while todo := self.left[length]:
                free = min((r for r, runs in room.items() if r >= length and runs), default=None)
                if free is None:
                    first, n, free = self.sequences, -(-todo // (self.capacity // length)), self.capacity
                    self.sequences += n
                else:
                    first, n = room[free].pop()
                times = min(todo, n)
                self.put(length, times, first, self.capacity - free)
                room[free - length].append((first, times))
                if n > times:
                    room[free].append((first + times, n - times))


def plan(counts: dict[int, int], capacity: int, rounds: int = ROUNDS) -> pd.DataFrame:
    """Runs of items in order of length: ``item`` (the run's first), ``sequence`` and ``offset``.

    Configurations that fill a sequence are used as often as the solution
    says, rounded so that their running total keeps to it; the items left
    over go best-fit. Sequences are numbered without gaps.
    """
    made = _Plan(counts, capacity)
    if counts:
        lengths = np.array(sorted(counts))
        solution = solve(lengths, np.array([counts[n] for n in lengths.tolist()]), capacity, rounds)
        due = 0.5
        for configuration, times in sorted(solution.items(), key=lambda x: (-x[1], x[0])):
            if sum(length * n for length, n in configuration) == capacity:
                due += times
                made.use(configuration, int(due))
                due -= int(due)
    made.best_fit()
    runs = [run for length in sorted(made.runs) for run in made.runs[length]]
    table = pd.DataFrame(runs, columns=["times", "sequence", "offset"], dtype="int64")
    return table.assign(item=table.times.cumsum() - table.times)


@F.pandas_udf(LongType())
def _rank_in_task(lengths: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """How many earlier rows of the task have the same length."""
    seen: Counter = Counter()
    for batch in lengths:
        ranks = batch.groupby(batch, dropna=False).cumcount() + batch.map(seen).fillna(0).astype("int64")
        seen.update(batch.value_counts().to_dict())
        yield ranks


def pack(items: DataFrame, length: str, capacity: int, rounds: int = ROUNDS, rank: str | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``items``, so that each sequence holds at most ``capacity``.

    The items of a sequence follow each other from offset 0 without gaps.
    Lengths must lie between 1 and ``capacity``; longer items have to be cut
    before, and NULL lengths are refused as well. No items give no rows.
    Columns named ``sequence_id`` or ``offset`` are replaced.

    The items are written once, to a new folder of the shared work root. Each
    knows how many of its length its task had before; together with a small
    table of how many other tasks had, that gives its place. Items whose task
    has counted this already have it in the column ``rank``, which is dropped.
    """
    spark = items.sparkSession
    folder = new_run_dir(spark, "packing")
    kept = items.drop("sequence_id", "offset", *([rank] if rank else []))
    ranked = items.select(F.struct(*kept.columns).alias("item"), F.col(length).cast("long").alias("length"), F.spark_partition_id().alias("task"),
                          *([F.col(rank).alias("rank")] if rank else []))
    (ranked if rank else ranked.withColumn("rank", _rank_in_task("length"))).write.parquet(os.path.join(folder, "items"))
    fixed = spark.read.parquet(os.path.join(folder, "items"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    (fixed.groupBy("length", "task").agg(F.count("*").alias("count"))
     .select("length", "task", "count", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
     .write.parquet(os.path.join(folder, "counts")))
    tasks = spark.read.parquet(os.path.join(folder, "counts"))
    counts = {row[0]: row[1] for row in tasks.groupBy("length").agg(F.sum("count")).collect()}
    if any(n is None or not 0 < n <= capacity for n in counts):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    runs = plan(counts, capacity, rounds)
    before = np.zeros(capacity + 1, dtype=np.int64)
    before[list(counts)] = list(counts.values())
    before = before.cumsum() - before
    starts, sequences, offsets = (runs[c].to_numpy() for c in ("item", "sequence", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        item = before[lengths.to_numpy()] + ranks.to_numpy()
        run = np.searchsorted(starts, item, side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[run] + item - starts[run], "offset": offsets[run]})

    return (fixed.join(tasks.select("length", "task", "start"), ["length", "task"])
            .select("item", place("length", F.col("start") + F.col("rank")).alias("place")).select("item.*", "place.*"))


def packed_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, *, ids: bool = True) -> DataFrame:
    """Tokenize the texts of ``docs``, cut those that exceed a sequence, and pack the pieces.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length``, ``ids_crc32`` of its little-endian
    32-bit ids, with ``ids`` also these, then ``sequence_id`` and ``offset``.
    Every document ends with ``end_id``; a NULL or empty text has it alone.
    Repeated rows are documents of their own. Other columns are ignored.
    """
    found = token_pieces(F.col("text"), tokenizer, capacity, end_id)
    size = F.octet_length("ids") / 4
    cut = (docs.select("doc_id", found.alias("found"))
           .select("doc_id", (F.octet_length(F.col("found.pieces")[0]) / 4).alias("first"), "found.ranks", F.posexplode("found.pieces").alias("piece", "ids"))
           .select("doc_id", "piece",
                   F.when(F.col("piece") == 0, 0).otherwise(F.col("first") + (F.col("piece") - 1) * capacity)
                   .cast("long").alias("start"),
                   size.cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), *(["ids"] if ids else []),
                   F.get("ranks", "piece").alias("rank")))
    return pack(cut, "length", capacity, rank="rank")
