"""Environments: sets of tables that are published together.

A folder holds an environment. Its versions are listed in small numbered files
below ``versions``; the highest number is current and names the folder of
every table. Publishing writes all tables first and then adds one such file by
a single rename, so readers see all tables of one version or of the other. A
new session needs the environment's folder alone.
"""

from __future__ import annotations

import json
import logging
import os
import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from sitelake.sources.snapshots import table_output, write_concurrently


@dataclass(frozen=True)
class Version:
    """A published version: its name, the folder of each table and the number of the version before it."""

    name: str
    tables: dict[str, str]
    before: int | None


@dataclass(frozen=True)
class Publication:
    """Whether a version became current, and why not."""

    published: bool
    cause: str | None = None


def _files(spark: SparkSession, root: str):
    """The folder of an environment's version files and the file system that holds it."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(root, "versions"))
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _numbers(spark: SparkSession, root: str) -> list[int]:
    folder, system = _files(spark, root)
    names = [f.getPath().getName() for f in system.listStatus(folder)] if system.exists(folder) else []
    return sorted(int(n.removesuffix(".json")) for n in names if n.removesuffix(".json").isdigit())


def _read(spark: SparkSession, root: str, number: int) -> Version:
    folder, system = _files(spark, root)
    stream = system.open(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, f"{number:08}.json"))
    try:
        return Version(**json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
    finally:
        stream.close()


def current_version(spark: SparkSession, root: str) -> Version | None:
    """The version that readers of the environment ``root`` see, or None if there is none yet."""
    numbers = _numbers(spark, root)
    return _read(spark, root, numbers[-1]) if numbers else None


def current_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The current tables of the environment ``root``, all of one version; empty if nothing was published."""
    version = current_version(spark, root)
    return {} if version is None else {t: spark.read.parquet(path) for t, path in version.tables.items()}


def _add(spark: SparkSession, root: str, version: Version, number: int) -> None:
    """Make ``version`` the current one, by one rename of a complete file."""
    folder, system = _files(spark, root)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    draft, final = path(folder, f"draft-{uuid.uuid4().hex}"), path(folder, f"{number:08}.json")
    stream = system.create(draft)
    stream.write(bytearray(json.dumps(asdict(version)).encode()))
    stream.close()
    if system.exists(final) or not system.rename(draft, final):
        raise RuntimeError(f"another run published version {number} of {root} at the same time")


def switch(spark: SparkSession, root: str, name: str, tables: Mapping[str, str]) -> None:
    """Make written tables, given by their folders, the current version of ``root`` together."""
    numbers = _numbers(spark, root)
    last = numbers[-1] if numbers else None
    _add(spark, root, Version(name, dict(tables), last), (last or 0) + 1)


def publish(spark: SparkSession, root: str, name: str, tables: Mapping[str, DataFrame]) -> Publication:
    """Write ``tables`` and make them current together, unless a write fails or a table is empty.

    Otherwise the current version stays. The version before remains on disk
    as the backup that :func:`go_back` returns to.
    """
    folder = os.path.join(root, "tables", uuid.uuid4().hex)
    outputs = {t: table_output(t, df, os.path.join(folder, t)) for t, df in tables.items()}
    try:
        rows = write_concurrently(outputs)
    except Exception as error:
        logging.getLogger(__name__).warning("%s keeps its version, %s could not be written: %s", root, name, error)
        return Publication(False, f"{type(error).__name__}: {error}")
    if empty := [t for t in tables if not rows[t]]:
        return Publication(False, f"no rows in {', '.join(empty)}")
    switch(spark, root, name, {t: path for t, (_, path, _) in outputs.items()})
    return Publication(True)


def go_back(spark: SparkSession, root: str) -> Publication:
    """Return to the version before the current one; without one nothing changes."""
    numbers = _numbers(spark, root)
    before = _read(spark, root, numbers[-1]).before if numbers else None
    if before is None:
        return Publication(False, "there is no earlier version")
    _add(spark, root, _read(spark, root, before), numbers[-1] + 1)
    return Publication(True)
