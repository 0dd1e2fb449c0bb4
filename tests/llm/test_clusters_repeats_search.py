"""Clusters, repeated strings and ranked search against plain versions. All texts and vectors are made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from sitelake.llm import centroids, repeats, search


def plain_clusters(rows, dims, scale, count, rounds):
    """The same clustering with whole vectors and Python integers."""
    kept = [(i, [math.floor(scale * float(np.float32(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    name = lambda i: hashlib.sha256(f"2:{'' if i is None else i}".encode()).hexdigest()
    middle = [v for _, v in sorted(kept, key=lambda r: (name(r[0]), r[1]))[:count]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(middle))
    for _ in range(rounds):
        members = [[] for _ in middle]
        for _, v in kept:
            members[near(v)[1]].append(v)
        middle = [[sum(x) // len(own) for x in zip(*own)] if own else c for own, c in zip(members, middle)]
    found = [(i, *near(v)[::-1]) for i, v in kept]
    inertia = Counter()
    for _, k, d in found:
        inertia[k] += d
    return Counter((i, k, d, inertia[k], sum(inertia.values()), hashlib.sha256(",".join(map(str, middle[k])).encode()).hexdigest())
                   for i, k, d in found)


@pytest.mark.parametrize(("block", "group"), [(2, 1 << 15), (1, 7), (3, 50)])
def test_clusters(spark, block, group):
    rng = np.random.default_rng(3)
    rows = [(k, rng.normal(size=5).round(1).tolist()) for k in range(120)]
    rows += rows[:20] + [(None, [0.5] * 5), (7, [0.25] * 5), (200, None), (201, []), (202, [1.0] * 4), (203, [1.0, None, 1.0, 1.0, 1.0]),
                         (204, [float("nan")] * 5), (205, [float("inf")] * 5), (206, [0.0] * 5)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, cluster string").repartition(3)
    for count in (6, 500):
        found = centroids.cluster(table, 5, 4, count, 3, block=block, group=group).collect()
        assert Counter(map(tuple, found)) == plain_clusters(rows, 5, 4, count, 3)
    assert centroids.cluster(table.limit(0), 5).count() == 0


def test_components_that_would_overflow_are_refused(spark):
    table = spark.createDataFrame([(1, [1e9])], "vec_id long, embedding array<float>")
    with pytest.raises(Exception, match="components must be smaller"):
        centroids.cluster(table, 1).collect()


def plain_repeats(texts, length):
    """Per text: bytes, bytes removed, runs removed and the checksum of the rest."""
    data = [(t or "").encode() for t in texts]
    times = Counter(d[k:k + length] for d in data for k in range(len(d) - length + 1))
    for d in data:
        gone = [False] * len(d)
        for k in range(len(d) - length + 1):
            if times[d[k:k + length]] > 1:
                gone[k:k + length] = [True] * length
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        yield len(d), sum(gone), runs, hashlib.sha256(bytes(b for b, g in zip(d, gone) if not g)).hexdigest()


@pytest.mark.parametrize("length", [3, 12, 40, 400])
def test_repeated_strings(spark, length):
    rng = random.Random(length)
    word = lambda n, letters="abcdefgh ü": "".join(rng.choices(letters, k=n))
    passages = [word(length + k) for k in range(-3, 6)] + [word(3 * length)]
    texts = [None, "", "x", "a" * (2 * length), "b" * length, word(length), "ab" * length]
    for _ in range(60):
        texts.append(word(rng.randrange(2 * length)) + rng.choice(passages) + word(rng.randrange(length)) + rng.choice(passages)[1:])
    texts += texts[10:14] + [passages[-1][:length], "c" * (length - 1), "c" * (length - 1)]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, key int").repartition(5)
    found = sorted(map(tuple, repeats.remove_repeats(docs, length).collect()))
    assert found == [(k, *row) for k, row in enumerate(plain_repeats(texts, length))]
    assert repeats.remove_repeats(docs.limit(0), length).count() == 0


def test_spans_of_long_texts(monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK", 50)
    rng = random.Random(1)
    text = "".join(rng.choices("ab", k=400)).encode()
    anchors, _, lows, highs = map(np.concatenate, zip(*repeats.spans(text, 20)))
    assert [k for low, high in zip(lows, highs) for k in range(low, high + 1)] == [*range(381)]
    near = {}
    for anchor, low, high in zip(anchors, lows, highs):
        for k in range(low, high + 1):
            near.setdefault(text[k:k + 20], set()).add(anchor)
    assert all(len(anchors) == 1 for anchors in near.values())


def plain_ranks(docs, items, most):
    """Scores of all pairs of a document and an item, with Python integers."""
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    split = [(i, words(t)) for i, t in docs]
    full, total = sum(bool(w) for _, w in split), sum(len(w) for _, w in split)
    having = Counter(w for _, own in split for w in set(own))
    asked = {}
    for i, t in items:
        asked.setdefault(i, set()).update(words(t))
    for item, terms in asked.items():
        scores = []
        for i, own in split:
            times = Counter(own)
            damp = 10 + 90 * len(own) * full // total
            score = sum(math.floor(1000 * math.log((2 * full + 2) / (2 * having[w] + 1))) * (10 ** 9 * times[w] // (1000 * times[w] + 8 * damp))
                        for w in terms if times[w])
            if score:
                scores.append((-score, i is None, i or 0, i))
        for rank, (score, _, _, i) in enumerate(sorted(scores)[:most], 1):
            yield item, rank, i, -score


def test_ranked_search(spark, monkeypatch):
    monkeypatch.setattr(search, "WORDS", 5)
    monkeypatch.setattr(search, "DOCS", 16)
    rng = random.Random(4)
    word = lambda: rng.choice(["Apple", "apple", "PEAR", "pear2", "öl", "Öl", "x_y", "naïve", "9", "ß", *"abcdefghij"])
    text = lambda n: "".join(word() + rng.choice(" .,-\n \x1f") for _ in range(n))
    docs = [(k, text(rng.randrange(30))) for k in range(150)]
    docs += docs[:30] + [(500 - k, "a b pear") for k in range(20)] + [(None, "a b pear"), (600, None), (601, ""), (602, "?!"), (603, text(5000))]
    items = [(k, text(rng.randrange(1, 12))) for k in range(12)] + [(3, "öl pear"), (20, "pear b a a"), (21, None), (22, "unheard"), (None, "apple")]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(4)
    asked = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, doc_id int")
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    for at_once in (search.ITEMS, 5):
        found = sorted(map(tuple, search.rank(table, asked, 10, at_once).collect()), key=key)
        assert found == sorted(plain_ranks(docs, items, 10), key=key)
    assert search.rank(table.limit(0), asked).count() == search.rank(table, asked.limit(0)).count() == 0
