"""Environment clone jobs: pull to local, push to staging, first deploy, and their previews."""

from __future__ import annotations

import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from sitelake.jobs import as_datetime
from sitelake.plans import clone as plans
from sitelake.session import new_run_dir
from sitelake.sources.tables import read_table


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, root, t) for t in plans.CLONED_TABLES}


def clone_environment(spark: SparkSession, root: str, directions: Sequence[str] = ("pull", "push"),
                      as_of: datetime | str | None = None, out: str | None = None,
                      password_hash: str | None = None) -> DataFrame:
    """Clone every site's tables in each direction; rows written and cells rewritten per table."""
    out = out or new_run_dir(spark, "clone")
    tables, comps = _tables(spark, root), read_table(spark, root, "site_components")
    def run(direction: str) -> DataFrame:
        return plans.clone_environment(spark, tables, comps, direction, as_datetime(as_of),
                                       os.path.join(out, direction), password_hash)

    with ThreadPoolExecutor(max_workers=len(directions)) as pool:
        return reduce(DataFrame.unionByName, list(pool.map(run, directions)))


def pull_environment(spark: SparkSession, root: str, as_of: datetime | str | None = None, out: str | None = None,
                     password_hash: str | None = None) -> DataFrame:
    """Clone production to each site's local environment and report what changed."""
    out = out or new_run_dir(spark, "pull")
    return plans.pull_environment(spark, _tables(spark, root), read_table(spark, root, "site_components"),
                                  as_datetime(as_of), out, password_hash)


def pull_staging(spark: SparkSession, root: str, as_of: datetime | str | None = None, out: str | None = None,
                 password_hash: str | None = None) -> DataFrame:
    """Clone each site's staging copy, whose tables ``root`` holds, to its local environment and report what changed."""
    return plans.pull_environment(spark, _tables(spark, root), read_table(spark, root, "site_components"), as_datetime(as_of),
                                  out or new_run_dir(spark, "pull_staging"), password_hash, source="staging")


def push_to_staging(spark: SparkSession, root: str, as_of: datetime | str | None = None, out: str | None = None,
                    dry_run: bool = False) -> DataFrame:
    """Push each site to staging (or only preview it with ``dry_run``)."""
    out = out or new_run_dir(spark, "push")
    return plans.push_to_staging(spark, _tables(spark, root), read_table(spark, root, "site_components"),
                                 read_table(spark, root, "site_tables"), as_datetime(as_of), out, dry_run)


def first_deploy(spark: SparkSession, root: str, target: str = "staging", as_of: datetime | str | None = None,
                 out: str | None = None) -> DataFrame:
    """First deploy of each site to staging or production, with the upload copy plan."""
    out = out or new_run_dir(spark, "first_deploy")
    return plans.first_deploy(spark, _tables(spark, root), read_table(spark, root, "site_components"),
                              read_table(spark, root, "upload_files"), as_datetime(as_of), target, out)


def compare_environments(spark: SparkSession, root: str) -> DataFrame:
    """Production and staging side by side per site, with transfer time."""
    return plans.compare_environments(read_table(spark, root, "site_options"), read_table(spark, root, "site_tables"),
                                      read_table(spark, root, "site_components"))
