"""Run reports written next to a run's outputs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame


def write_report(report: DataFrame, report_dir: str) -> str:
    """Write a run's report document (column ``report_json`` of a one-row report) under ``report_dir``.

    The document is written by Spark as one text file in ``report_dir/report.json/``, so the folder can
    be on any file system the cluster shares. It lists one entry per registry entry of the run, so it is
    small whatever the size of the sites' data.
    """
    path = os.path.join(report_dir, "report.json")
    report.select("report_json").coalesce(1).write.mode("errorifexists").text(path)
    return path


def read_report(spark, report_dir: str) -> str:
    """The report document written by :func:`write_report`."""
    return spark.read.text(os.path.join(report_dir, "report.json"), wholetext=True).first()[0]
