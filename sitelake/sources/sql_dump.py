"""Reading table rows from MySQL dump files of many sites.

Spark's text source splits each file into statements at ``;\\n`` (dumps
escape newlines inside strings, so that never splits a value). Comment
lines are stripped, the ``INSERT`` statements of the wanted table kept,
and each statement's tuples are split by a small vectorized parser that
understands quoting, backslash escapes, ``NULL`` and hex literals. Values
are then cast to the caller's schema by Spark. The caller gives the
schema; no DDL is parsed.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Site of a dump file: a ``site=<name>`` folder, else the file name without ``.sql``.
DEFAULT_SITE_PATTERN = r"(?:site=([^/]+)/[^/]*$|([^/]+?)\.sql$)"

#: MySQL string escapes and the characters they stand for.
ESCAPES = {"0": "\x00", "'": "'", '"': '"', "b": "\b", "n": "\n", "r": "\r", "t": "\t", "Z": "\x1a", "\\": "\\",
           "%": "\\%", "_": "\\_"}

#: One value and what follows it: text, NULL, bytes in either notation, or a number.
_VALUE = re.compile(
    r"""\s*(?:'((?:[^'\\]++|\\.|'')*+)'|(NULL)|0x([0-9a-fA-F]*)|[xX]'([0-9a-fA-F]*)'"""
    r"""|([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?))\s*([,)])""", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)|''", re.DOTALL)
_NEXT_ROW = re.compile(r"[\s,]*(\(|;|\Z)")

#: Comments and white space before a statement.
LEADING_COMMENTS = r"^(?:\s+|(?:--|#)[^\n]*(?:\n|\z)|/\*[\s\S]*?\*/)+"


class DumpSyntaxError(ValueError):
    """A statement's VALUES list could not be read."""


def parse_values(statement: str) -> list[list[str | None]]:
    """The tuples of one ``INSERT ... VALUES (...),(...)`` statement as text values (NULL as None)."""
    values = re.search(r"\sVALUES\b", statement, re.IGNORECASE)
    if values is None:
        raise DumpSyntaxError("no VALUES clause")
    rows: list[list[str | None]] = []
    at = values.end()
    while True:
        opening = _NEXT_ROW.match(statement, at)
        if opening is None:
            raise DumpSyntaxError(f"expected '(' at {at}")
        if opening[1] != "(":
            return rows
        at, row, end = opening.end(), [], ","
        while end == ",":
            value = _VALUE.match(statement, at)
            if value is None:
                raise DumpSyntaxError(f"unreadable value at {at}")
            text, null, hex_digits, quoted_digits, number, end = value.groups()
            if text is not None:
                row.append(_ESCAPED.sub(lambda m: ESCAPES.get(m[1], m[1]) if m[1] else "'", text))
            elif null or number:
                row.append(number)
            else:
                row.append(bytes.fromhex(hex_digits or quoted_digits or "").decode("utf-8", "replace"))
            at = value.end()
        rows.append(row)


@F.pandas_udf(T.ArrayType(T.ArrayType(T.StringType())))
def _tuples(statements: pd.Series) -> pd.Series:
    return pd.Series([parse_values(s) for s in statements])


def read_sql_dump(spark: SparkSession, paths: str | Sequence[str], table: str, schema: T.StructType,
                  site_pattern: str = DEFAULT_SITE_PATTERN, prefixes: Sequence[str] = ("wp_",)) -> DataFrame:
    """Rows of ``table`` from dump files, typed by ``schema`` (without ``site``), with the file's site.

    ``table`` is matched after one of the tables' ``prefixes`` (``options``
    matches ``wp_options`` but not ``wp_plugin_options``). Values are cast by
    position to ``schema``.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    text = spark.read.text(paths, lineSep=";\n").select(F.col("value"), F.input_file_name().alias("_file"))
    stmt = F.regexp_replace("value", LEADING_COMMENTS, "")
    names = "|".join(re.escape(p + table) for p in prefixes)
    inserts = (text.select(stmt.alias("stmt"), "_file")
               .filter(F.col("stmt").rlike(r"^(?i)INSERT\s+(IGNORE\s+)?INTO\s+`?(?:" + names + r")`?\s")))
    site = F.expr("url_decode(_site_raw)")
    rows = (inserts.select(F.coalesce(F.nullif(F.regexp_extract("_file", site_pattern, 1), F.lit("")),
                                      F.regexp_extract("_file", site_pattern, 2)).alias("_site_raw"),
                           F.explode(_tuples(F.concat(F.col("stmt"), F.lit(";")))).alias("t"))
            .select(site.alias("site"), "t"))
    cols = [F.col("t")[i].cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    return rows.select("site", *cols)
