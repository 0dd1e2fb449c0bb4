"""Turns the table of documents into training sequences, stage by stage.

Each stage reads what the one before it wrote. All but the last return the
columns of the documents, so stages can be left out or run on their own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sitelake.llm import jobs, quality, simhash, toxicity
from sitelake.session import new_run_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality.drop_rejected(docs)


def drop_toxic_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that score as toxic."""
    return toxicity.drop_toxic(docs, jobs.toxicity_model(docs, jobs.read(spark, sf_dir, "labels")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document's pieces and their places in training sequences."""
    return jobs.packed_documents(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("toxicity", drop_toxic_texts),
    ("near-duplicates", keep_one_of_each),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; their results stay in a new folder of the shared work root."""
    folder = new_run_dir(spark, "corpus")
    docs = jobs.read(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"{number}-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
