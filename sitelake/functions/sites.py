"""Scoping site-keyed tables to a set of sites.

Plain joins: Spark broadcasts the side with one row per site where its size
allows, and splits a site with very many rows where it does not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def restrict_to_sites(df: DataFrame, sites: DataFrame, keep: bool = True) -> DataFrame:
    """Rows of ``df`` whose site is (``keep``) or is not (``not keep``) among ``sites``.

    A row without a site is never among them.
    """
    return df.join(sites.select("site").distinct(), "site", "left_semi" if keep else "left_anti").select(*df.columns)
