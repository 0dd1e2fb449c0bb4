"""Jobs over the tables of a text corpus: each reads Parquet tables under a folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelake.llm import (
    caps, centroids, extraction, katz, packing, pieces, quality, repeats, search, sharding, simhash, toxicity, urls,
)
from sitelake.llm.batches import small_batches

#: The tokenizer whose ids training sequences hold, in the folder that TOKENIZER_DIR names.
TOKENIZER, END_ID, SEQUENCE_TOKENS = "byte_bpe_50k.json", 2, 1024


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    small_batches(spark)
    return spark.read.parquet(os.path.join(root, f"{table}.parquet"))


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The content of a tokenizer file in ``folder`` or, by default, in the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def shard_documents(spark: SparkSession, root: str, shards: int = 16) -> DataFrame:
    """Each document's shard and place there, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"))
    return sharding.assign_shards(docs, "doc_id", sharding.equal_weights(shards), sharding.equal_weights(shards + 1))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(read(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_documents(docs: DataFrame, *, ids: bool = True) -> DataFrame:
    """The pieces of ``docs`` in training sequences of 1024 tokens, with their token ids unless ``ids`` is false."""
    small_batches(docs.sparkSession)
    return packing.packed_pieces(docs, tokenizer_file(TOKENIZER).decode(), SEQUENCE_TOKENS, END_ID, ids=ids)


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document goes in training sequences."""
    return packed_documents(read(spark, root, "documents"), ids=False)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Each document's word and line counts and whether the quality rules keep it."""
    return quality.judge(read(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def _fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, from the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string")) % folds


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """A toxicity model trained on the labels of four folds in five."""
    return toxicity.fit(docs, labels.where(_fold(F.col("doc_id"), 5) != 0))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each document's toxicity, and whether its label was held out of training."""
    docs = read(spark, root, "documents")
    model = toxicity_model(docs, read(spark, root, "labels"))
    held_out = _fold(F.col("doc_id"), 5) == 0
    return docs.select("doc_id", held_out.alias("held_out"), toxicity.score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


#: URL rules: a host with all its subdomains, and the start of the path.
BLOCKED, ALLOWED = ("net/", "example.com/de/"), ("example.net/en/", "org/fr/")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Each page's host, path, the rule that fits, and whether the page may be fetched."""
    return urls.judge_urls(read(spark, root, "pages").select("page_id", "url"), BLOCKED, ALLOWED).select(
        "page_id", "host", "path", "rule", "verdict", "score")


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each vector's number of near-duplicates, its group, and whether it stays as the group's only one."""
    return caps.near_vectors(read(spark, root, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))


#: The SentencePiece model that documents are encoded with.
PIECE_MODEL = "piece_bpe_32k.model"


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SentencePiece ids, whether the original library has the same, and whether they give back the text."""
    model = tokenizer_file(PIECE_MODEL)
    found = read(spark, root, "documents").select("doc_id", "text", pieces.encode(F.col("text"), model).alias("found"))
    return found.select("doc_id", F.size("found.ids").alias("n_tokens"), "found.ids", F.col("found.same").alias("same_ids"),
                        (pieces.decode(F.col("found.ids"), model) == F.coalesce("text", F.lit(""))).alias("same_text"))


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each page."""
    texts = read(spark, root, "pages").select("page_id", "url", extraction.main_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each document's log10 chance under a language model trained on six folds in seven."""
    docs, held_out = read(spark, root, "documents"), _fold(F.col("doc_id"), 7) == 2
    model = katz.train(docs.where(~held_out))
    return katz.score(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                          F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Each vector's cluster of 40 and its squared distance to the cluster's centroid."""
    return centroids.cluster(read(spark, root, "embeddings"), dims=64)


def texts_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document goes with the strings of 400 bytes that occur more than once, and what is left."""
    return repeats.remove_repeats(read(spark, root, "documents"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.rank(read(spark, root, "documents"), read(spark, root, "benchmark"))
