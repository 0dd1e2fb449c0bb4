"""How many rows Python workers get at a time."""

from __future__ import annotations

from pyspark.sql import SparkSession


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Let Python workers of this session get at most ``rows`` rows at a time, as texts are long.

    Spark's usual ten thousand texts and what is made of them take hundreds of
    megabytes in each worker.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= rows:
        spark.conf.set(key, str(rows))
