"""Columns of the caller that share a name with a helper column, and SentencePiece models of the unigram kind."""

import random

from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from sitelake.llm import pieces, sharding, urls


def test_helper_names_leave_the_callers_columns_alone(spark):
    rows = [(k, f"https://{'abcdef'[k % 6]}.{'net' if k % 2 else 'org'}/fr/{k}", k * 2, k * 3, "mine") for k in range(40)]
    made = spark.createDataFrame(rows, "id long, url string, _start long, _chunk long, allowed string")
    mine = {(r.id, r.url, r._start, r._chunk, r.allowed) for r in made.collect()}

    sharded = sharding.assign_shards(made.withColumn("slot", F.lit(-1)), "id", sharding.equal_weights(3), sharding.equal_weights(4))
    assert sharded.columns == [*made.columns, "shard", "grown_shard", "slot"]
    found = sharded.collect()
    assert {tuple(r)[:5] for r in found} == mine
    for shard in range(3):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))

    judged = urls.judge_urls(made.withColumn("score", F.lit("old")).withColumn("_text", F.lit("t")), ("net/",), ("org/fr/",))
    assert judged.columns == [*made.columns, "_text", "host", "path", "rule", "verdict", "score"]
    found = judged.collect()
    assert {tuple(r)[:5] for r in found} == mine and {r._text for r in found} == {"t"}
    assert all(r.verdict == ("block" if r.id % 2 else "allow") for r in found)


def unigram_model() -> bytes:
    """A small unigram model with byte fallback, its pieces and scores set by hand."""
    proto = sentencepiece_model_pb2.ModelProto()
    kinds = proto.SentencePiece

    def add(piece, score=0.0, kind=kinds.NORMAL):
        proto.pieces.add(piece=piece, score=score, type=kind)

    add("<unk>", kind=kinds.UNKNOWN)
    add("<s>", kind=kinds.CONTROL)
    add("</s>", kind=kinds.CONTROL)
    for byte in range(256):
        add(f"<0x{byte:02X}>", kind=kinds.BYTE)
    words = ("▁", "a", "b", "c", "n", "ä", "an", "ba", "▁ba", "nan", "▁banan", "ana", "▁a", "cab", "▁cabana", "nä")
    for rank, piece in enumerate(words):
        add(piece, -2.0 - 0.37 * rank + 0.9 * len(piece))
    trainer, normal = proto.trainer_spec, proto.normalizer_spec
    trainer.model_type, trainer.byte_fallback, trainer.vocab_size = trainer.UNIGRAM, True, len(proto.pieces)
    normal.name, normal.add_dummy_prefix, normal.remove_extra_whitespaces, normal.escape_whitespaces = "identity", True, True, True
    return proto.SerializeToString()


def test_unigram_pieces_equal_the_original(spark):
    model = unigram_model()
    original, draw = SentencePieceProcessor(model_proto=model), random.Random(7)
    texts = ["banana", "cabana banana", "  a  b ", "", "x", "nänä ☃ ba", "日本 banan", "a\tb\nc", None]
    texts += ["".join(draw.choice("abcnä x☃") for _ in range(draw.randrange(60))) for _ in range(300)]
    asked = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "id int, text string")
    encoded = asked.select("id", pieces.encode(F.col("text"), model).alias("found"))
    found = {r.id: r.found for r in encoded.collect()}
    for k, text in enumerate(texts):
        assert list(found[k].ids) == original.encode(text or ""), text
        assert found[k].same
    decoded = encoded.select("id", pieces.decode(F.col("found.ids"), model).alias("text")).collect()
    assert {r.id: r.text for r in decoded} == {k: original.decode(original.encode(t or "")) for k, t in enumerate(texts)}
