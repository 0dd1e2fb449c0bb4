"""Repaired serialized values and replayed caches against plain versions. All values and requests are made up for the tests."""

import os
import random
import re
import tempfile
import time
from collections import defaultdict
from datetime import datetime, timedelta
from sitelake.operators import cache_replay, cdn
from sitelake.schemas import SCHEMAS


def readings(text, at, left, outer):
    """All ways to read the rest of a value, as lists of string places, by trying every end of every string."""
    if left == 0:
        if outer is None:
            return [[]] if at == len(text) else []
        return readings(text, at + 1, *outer) if text[at:at + 1] == "}" else []
    after = (left - 1, outer)
    if m := re.compile(r's:\d+:"').match(text, at):
        ends = [k for k in range(m.end(), len(text)) if text[k:k + 2] == '";']
        return [[(at, m.end(), k), *rest] for k in ends for rest in readings(text, k + 2, *after)]
    if m := re.compile(r"i:[+-]?\d+;").match(text, at):
        return readings(text, m.end(), *after)
    if left % 2 == 0:
        return []
    if m := re.compile(r"N;|b:[01];").match(text, at):
        return readings(text, m.end(), *after)
    if m := re.compile(r"a:(\d+):\{").match(text, at):
        return readings(text, m.end(), 2 * int(m[1]), after)
    return []


def test_cache_replay_equals_a_plain_loop(spark):
    rng = random.Random(6)
    rows = []
    for k in range(1500):
        url = rng.choice(["https://z.example/a.css", "https://z.example/b.png?v=1", "https://z.example/cart/", "https://z.example/x"])
        at = datetime(2024, 1, 1) + timedelta(seconds=rng.choice([rng.randrange(90), 30 * rng.randrange(40)]))
        rows.append((k, rng.choice(["z", "y"]), at, at, "GET", url, rng.choice([None, "x=1"]), 200, k, "v", "", rng.choice([None] * 9 + ["page"])))
    rows += rows[:50]
    rng.shuffle(rows)
    log = spark.createDataFrame(rows, SCHEMAS["edge_requests"]).repartition(6)
    cached = {r.request_id for r in cdn.classify_requests(log).filter("cache").collect()}
    assert cached
    want = defaultdict(lambda: [0, 0, 0, 0])
    lifetimes = (1, 30, 45, 3600)
    for ttl in lifetimes:
        latest = {}
        for at, k, zone, url in sorted({(r[2], r[0], r[1], r[5]) for r in rows if r[11] is None}):
            total = want[ttl, zone]
            total[0] += 1
            total[1] += k in cached
            if k in cached and (zone, url) in latest and at - latest[zone, url] < timedelta(seconds=ttl):
                total[2] += 1
                continue
            total[3] += k
            if k in cached:
                latest[zone, url] = at
    with_small_batches = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(with_small_batches)
    try:
        for size in (before, "7"):
            spark.conf.set(with_small_batches, size)
            found = cache_replay.cache_ttl_what_if(log, lifetimes).collect()
            assert {(r.ttl, r.zone): [r.requests, r.cacheable, r.hits, r.origin_bytes] for r in found} == dict(want)
            assert all(r.hit_ratio == r.hits / r.requests for r in found)
    finally:
        spark.conf.set(with_small_batches, before)
    hits = {(r.ttl, r.zone): r.hits for r in found}
    assert all(hits[a, z] <= hits[b, z] for z in "zy" for a, b in zip(lifetimes, lifetimes[1:]))
