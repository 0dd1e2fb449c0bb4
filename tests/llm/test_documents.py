"""Sharding, near-duplicates, packing, quality, toxicity and language-model scores against plain restatements.

All texts are made up for the tests.
"""

import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sitelake.llm import components, jobs, katz, packing, pieces, quality, sharding, simhash, tokens, toxicity

SCHEMA = "doc_id long, text string, _at string, fingerprint string"
LONG = " ".join(f"word{k % 977}" for k in range(30_000))
TEXTS = [None, "", " \n\t ", "one", "One two", "a b c d e f g h " * 5, LONG, LONG + " end", LONG,
         "Zebras  graze here.\n\nüber 中文 😀\r\n", "same text", "same text"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, t, "x", "y") for k, t in enumerate(TEXTS)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_have_gapless_slots_and_growing_moves_rows_only_to_the_new_shard(spark, empty):
    records = spark.range(3000).select((F.col("id") % 1000).alias("key"), F.lit(1).alias("_at"))
    rows = sharding.assign_shards(records.drop("_at"), "key", sharding.equal_weights(4), sharding.equal_weights(5)).collect()
    slots, of_key = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        of_key[r.key].add(r.shard)
        assert r.grown_shard in (r.shard, 4)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in of_key.values())
    assert 400 < sum(r.grown_shard == 4 for r in rows) < 800
    assert sharding.assign_shards(empty.select("doc_id"), "doc_id", {0: 1.0}).count() == 0


def test_shares_follow_the_weights(spark):
    shares = Counter(r[0] for r in spark.range(8000).select(sharding.rendezvous_shard(F.col("id"), {0: 1.0, 1: 3.0})).collect())
    assert 2.7 < shares[1] / shares[0] < 3.3


def test_components_of_chains_loops_and_repeated_edges(spark):
    chain = [(k, k + 1) for k in range(10, 60)]
    edges = spark.createDataFrame([*chain, (5, 5), (1, 2), (2, 1), (1, 2), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(edges, "a", "b").collect()}
    assert found == {k: 10 for k in range(10, 61)} | {1: 1, 2: 1}


def brute_components(prints, radius):
    top = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius and top[i] != top[j]:
                low, high = sorted((top[i], top[j]))
                top = [low if t == high else t for t in top]
    return top


def test_near_duplicates_match_brute_force(docs, empty):
    rows = sorted(simhash.near_duplicates(docs).collect())
    assert [r.doc_id for r in rows] == list(range(len(TEXTS)))
    assert [r.component_id for r in rows] == brute_components([r.fingerprint % 2 ** 64 for r in rows], 2)
    assert rows[0].fingerprint == rows[1].fingerprint == rows[2].fingerprint == 0
    assert simhash.near_duplicates(empty).count() == 0
    kept = {r.doc_id for r in simhash.drop_near_duplicates(docs).collect()}
    assert kept == {r.component_id for r in rows}


def test_one_row_of_each_near_duplicate_group_stays_whatever_the_ids(spark):
    one, two, three = (" ".join(f"{name}{k}" for k in range(60)) for name in ("ash", "birch", "cedar"))
    rows = [(1, one), (1, one), (None, two), (None, two), (5, one), (5, three), (None, three)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=lambda r: r.text) == [(1, one), (None, two), (5, three)]


def test_fingerprints_link_across_split_trees(spark):
    rng = np.random.default_rng(1)
    middle = int(rng.integers(1 << 62))
    prints = {middle} | {middle ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 63, (150, 2))}
    prints = sorted(prints | {int(x) for x in rng.integers(1 << 62, size=50)})
    links = simhash.near_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 2, tree_size=16).collect()
    assert all((a ^ b).bit_count() <= 2 for a, b in links)
    top = list(range(len(prints)))
    for a, b in links:
        low, high = sorted((top[prints.index(a)], top[prints.index(b)]))
        top = [low if t == high else t for t in top]
    assert top == brute_components(prints, 2)


def test_texts_have_the_ids_of_the_tokenizers_library():
    content = jobs.tokenizer_file(jobs.TOKENIZER).decode()
    whole = Tokenizer.from_str(content)
    encode = tokens.Encoder(content).encode
    for text in ["", " ", "\n", "a\n'll b's  c\t d", "<|endoftext|> x", "a  <|endoftext|>  b<|endoftext|><|endoftext|>", "<|endoftext", "中文 é  😀\x85", *filter(None, TEXTS)]:
        assert np.frombuffer(encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_white_space_of_any_length_is_split_as_if_it_were_short():
    encode = tokens.Encoder(jobs.tokenizer_file(jobs.TOKENIZER).decode()).encode
    assert encode("a" + " " * 2_000_000 + "b") == encode("a") + encode(" " * 1_999_999) + encode(" b")
    assert encode("a" + " " * 200_000 + "<|endoftext|>") == encode("a") + encode(" " * 200_000) + encode("<|endoftext|>")


def test_packed_pieces_fill_sequences_without_gaps(docs, empty):
    content = jobs.tokenizer_file(jobs.TOKENIZER).decode()
    rows = packing.packed_pieces(docs, content, 64, 2).collect()
    whole, of_doc, sequences = Tokenizer.from_str(content), defaultdict(list), defaultdict(list)
    for r in rows:
        of_doc[r.doc_id].append((r.piece, r.start, r.length, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.ids_crc32 == zlib.crc32(bytes(r.ids))
    for k, text in enumerate(TEXTS):
        ids, at = b"", 0
        for number, (piece, start, length, part) in enumerate(sorted(of_doc[k])):
            assert (piece, start, 4 * length) == (number, at, len(part))
            assert length == 64 or number == 0
            ids, at = ids + part, at + length
        assert np.frombuffer(ids, "<u4").tolist() == [*whole.encode(text or "", add_special_tokens=False).ids, 2]
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    assert len(sequences) <= -(-sum(r.length for r in rows) // 64) + 1
    assert packing.packed_pieces(empty, content, 64, 2).count() == 0


def test_pieces_of_a_task_are_ranked_among_those_as_long(docs):
    found = docs.coalesce(1).select(tokens.token_pieces(F.col("text"), jobs.tokenizer_file(jobs.TOKENIZER).decode(), 8, 2).alias("found"))
    seen = Counter()
    for row in found.collect():
        for piece, rank in zip(row.found.pieces, row.found.ranks, strict=True):
            assert rank == seen[len(piece)]
            seen[len(piece)] += 1
    assert seen[32] > 1


def test_plan_is_near_the_lower_bound():
    counts = Counter(np.random.default_rng(0).integers(1, 101, 5000).tolist())
    plan = packing.plan(counts, 100)
    used = int((plan.sequence + plan.times).max())
    assert plan.times.sum() == 5000
    assert used <= 1.01 * sum(n * k for n, k in counts.items()) / 100 + 1
    with pytest.raises(ValueError):
        packing.pack(_lengths([0]), "n", 10)


def _lengths(values):
    from pyspark.sql import SparkSession
    return SparkSession.getActiveSession().createDataFrame([(v,) for v in values], "n long")


def restated_counts(text):
    text = text or ""
    words, covered, seen = re.findall(r"[^\x20\x09-\x0D]+", text), set(), defaultdict(list)
    for k in range(len(words) - 7):
        seen[tuple(words[k:k + 8])].append(k)
    for places in seen.values():
        if len(places) > 1:
            covered.update(j for k in places for j in range(k, k + 8))
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_quality_counts_match_a_restatement(docs, spark, empty):
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for r in quality.judge(docs).collect():
        assert tuple(r[n] for n in names) == restated_counts(TEXTS[r.doc_id])
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
    assert quality.judge(empty).count() == 0


def test_quality_keeps_prose_and_rejects_menus_and_symbols(spark):
    prose = "\n".join(f"The {k}th sentence here says {k * 5} new things about topic {k * 7} and more." for k in range(9))
    texts = [prose, prose + "\nAll rights reserved.", " | ".join(f"Link{k}" for k in range(60)),
             " ".join(f"word{k}###" for k in range(60)), " ".join(f"BUY{k}!!" for k in range(60))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = quality.drop_rejected(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id: r.text for r in kept.collect()} == {0: texts[0], 1: texts[1]}
    assert quality.judge(docs.where("doc_id = 1")).first().clean_text == prose


def test_toxicity_on_held_out_texts(spark, empty):
    rng = np.random.default_rng(3)
    words = [f"w{k}" for k in range(400)]
    rows = []
    for k in range(1200):
        text = rng.choice(words, 40).tolist()
        if k % 6 == 0:
            text[int(rng.integers(40))] = "vileword"
        rows.append((k, " ".join(text), int(k % 6 == 0)))
    made = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(made.select("doc_id", "text"), made.where("doc_id < 900").select("doc_id", "toxic"))
    found = made.where("doc_id >= 900").select("toxic", toxicity.score(F.col("text"), model).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == (r.toxic == 1) for r in found]) > 0.98
    none = toxicity.fit(empty, made.select("doc_id", "toxic"))
    odd = spark.createDataFrame([(None,), ("",)], "text string").select(toxicity.score(F.col("text"), none)).collect()
    assert all(0 <= r[0] < 0.5 for r in odd)


def plain_katz(train, asked):
    """Log10 chances of texts by the textbook recursion, word by word."""
    split = lambda t: [*t.split(), None]
    words = Counter(w for t in train for w in split(t))
    pairs = Counter(p for t in train for p in zip(split(t), split(t)[1:]))
    of_words, of_pairs = (katz.discounts(Counter(c.values())) for c in (words, pairs))
    after = defaultdict(dict)
    for (a, b), n in pairs.items():
        after[a][b] = n * of_pairs.get(n, 1.0)
    low = {w: n * of_words.get(n, 1.0) / (sum(words.values()) + 1) for w, n in words.items()}
    unknown = 1 - sum(low.values())

    def chance(word, before):
        if before not in words:
            return low.get(word, unknown)
        kept = after[before]
        total = words[before] + (words[before] - sum(kept.values()) <= 1e-6)
        if word in kept:
            return kept[word] / total
        return (1 - sum(kept.values()) / total) / (1 - sum(low[w] for w in kept)) * low.get(word, unknown)

    return [sum(math.log10(chance(b, a)) for a, b in zip(["not a word", *split(t)], split(t))) for t in asked]


def test_language_model_scores(spark, docs, empty):
    rng = np.random.default_rng(5)
    texts = [" ".join(f"t{min(x, 30)}" for x in rng.geometric(0.2, 60)) for _ in range(40)]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = katz.train(made)
    chances = {r.word: 10 ** r.chance for r in model.words.collect()}
    assert math.isclose(sum(chances.values()) + 10 ** model.unknown, 1, rel_tol=1e-9)
    gains = {(r.word, r.next): r.gain for r in model.pairs.collect()}
    for row in model.words.collect():
        if row.word != model.numbers.of(katz.END)[0]:
            total = sum(10 ** (row.backoff + gains.get((row.word, w), 0.0)) * chances[w] for w in chances)
            assert math.isclose(total + 10 ** (row.backoff + model.unknown), 1, rel_tol=1e-5)
    few, many = (sorted(katz.score(made, model, frequent=n).collect()) for n in (3, 1 << 18))
    for a, b in zip(few, many):
        assert np.allclose(a, b, rtol=1e-6)
    counts = Counter(w for t in texts for w in [*t.split(), None])
    for r in many:
        words = [*texts[r.doc_id].split(), None]
        base = sum(math.log10((counts[w] + 1) / (sum(counts.values()) + len(counts) + 1)) for w in words)
        assert (r.n_tokens, r.n_known) == (61, 61) and math.isclose(r.base_score, base, rel_tol=1e-9)
    odd = katz.score(docs, model).collect()
    assert len(odd) == len(TEXTS) and all(r.score < 0 for r in odd)
    assert katz.score(docs, katz.train(empty)).count() == len(TEXTS)


def test_language_model_equals_the_plain_recursion(spark, monkeypatch):
    rng = np.random.default_rng(6)
    texts = [" ".join(f"t{x}" for x in rng.geometric(0.05, int(rng.integers(0, 80)))) for _ in range(60)]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    wanted = plain_katz(texts[:40], texts)
    for numbered, bucket, hot in ((1 << 20, 1 << 21, 1 << 16), (9, 300, 100), (0, 100, 5)):
        monkeypatch.setattr(katz, "BUCKET", bucket)
        monkeypatch.setattr(katz, "HOT", hot)
        model = katz.train(made.where("doc_id < 40"), numbered)
        for frequent in (5, 1 << 18):
            rows = sorted(katz.score(made, model, frequent).collect())
            assert np.allclose([r.score for r in rows], wanted, rtol=1e-6)
            known = {w for t in texts[:40] for w in t.split()}
            assert [r.n_known for r in rows] == [1 + sum(w in known for w in t.split()) for t in texts]


def test_buckets_answer_with_one_row_for_a_block_of_texts(spark, monkeypatch):
    rng = np.random.default_rng(7)
    texts = [" ".join(f"t{x}" for x in rng.integers(0, 200, 60)) for _ in range(300)]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    monkeypatch.setattr(katz, "BUCKET", 600)
    model = katz.train(made)
    found = katz.partial_scores(made, model, frequent=5)
    assert model.numbers.buckets > 30
    assert found.where("packed IS NULL").count() == len(texts)
    assert 0 < found.where("packed IS NOT NULL").count() <= 2 * model.numbers.buckets


def test_packed_columns_come_back():
    columns = np.array([[-(1 << 62), -5, 3, 3], [1 << 62, 0, -1, 7]])
    assert (katz.unpack(katz.pack(*columns), 2) == columns).all()


def test_words_are_numbered_in_one_python_worker_a_task(spark):
    keys = np.sort(katz.token_keys(b"red fox"))
    numbers = spark.sparkContext.broadcast(katz.Numbers(keys, np.arange(len(keys)), 0, 1))
    words = spark.createDataFrame([(int(k),) for k in [*keys, -1]], "key long").repartition(2)
    found = words.select(katz.number_of(F.col("key"), numbers).alias("word")).where("word >= 0")
    assert found._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert sorted(r.word for r in found.collect()) == [0, 1, 2]


def test_packed_pairs_are_summed():
    numbered, others = ([1, 1, 7], [2, 3, 1], [1, 4, 2]), ([-9, 4], [5, -6], [1, 1])
    packed = [katz.pack(*map(np.array, part)) for part in (numbered, others, numbered, others)]
    for part, found in zip((numbered, others), katz._sum_pairs(packed)):
        assert [c.tolist() for c in found] == [part[0], part[1], [2 * n for n in part[2]]]
    assert [len(c) for part in katz._sum_pairs([]) for c in part] == [0] * 6


def test_language_model_knows_pairs_seen_once(spark):
    texts = ["red fox runs home", "red fox sleeps", "old dog runs", "old owl sleeps home"]
    model = katz.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    counts = Counter(p for t in texts for p in zip(t.split(), [*t.split()[1:], ""]))
    key = lambda pair: tuple(int(model.numbers.of(katz.token_keys(w.encode())[:1])[0]) for w in pair)
    assert {(r.word, r.next): r["count"] for r in model.pairs.collect()} == {key(p): n for p, n in counts.items()}
    asked = spark.createDataFrame([(0, "dog runs"), (1, "dog sleeps")], "doc_id long, text string")
    seen, unseen = (r.score for r in sorted(katz.score(asked, model).collect()))
    assert seen > unseen


def test_pieces_equal_the_original_and_decode_to_the_text(docs):
    model = jobs.tokenizer_file(jobs.PIECE_MODEL)
    found = docs.select("text", pieces.encode(F.col("text"), model).alias("found"))
    rows = found.select("text", "found.*", pieces.decode(F.col("found.ids"), model).alias("back")).collect()
    original = pieces.PieceEncoder(model).original
    for r in rows:
        assert r.same and r.ids == original.encode(r.text or "") and r.back == (r.text or "")


def test_tokenizer_folder_comes_from_the_environment():
    assert jobs.tokenizer_file(jobs.TOKENIZER) == jobs.tokenizer_file(jobs.TOKENIZER, os.environ["TOKENIZER_DIR"])
