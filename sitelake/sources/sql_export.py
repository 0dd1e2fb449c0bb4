"""Writing site tables as MySQL dumps, one per site.

The dump of a site is a folder ``site=<name>`` of text files. One after the
other, in the order of their names, they make one dump that ``mysql`` can
import. The rows of a huge site are spread over many tasks and files, and none
of them has to hold a whole table.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitelake.schemas import SCHEMAS
from sitelake.sources.sql_dump import read_sql_dump

#: Exported tables: their name in a site's database, after its prefix, and the column that orders the rows.
DUMPED = {
    "site_posts": ("posts", "ID"), "site_postmeta": ("postmeta", "meta_id"), "site_options": ("options", "option_id"),
    "site_actions": ("actionscheduler_actions", "action_id"),
}
#: Column types of the created tables.
MYSQL_TYPES = {T.LongType(): "bigint", T.IntegerType(): "int", T.StringType(): "longtext", T.TimestampNTZType(): "datetime(6)"}
#: Characters that a string literal escapes, the backslash first.
ESCAPED = (("\\", "\\\\"), ("\x00", "\\0"), ("\n", "\\n"), ("\r", "\\r"), ("\x1a", "\\Z"), ("'", "\\'"))
SETTINGS = "SET NAMES utf8mb4;\nSET SESSION sql_mode = 'NO_AUTO_VALUE_ON_ZERO';\nSET SESSION foreign_key_checks = 0;\n"


class DumpMismatch(RuntimeError):
    """A finished dump does not hold the rows it was written from."""


def sql_literal(value: Column, dtype: T.DataType) -> Column:
    """A column's values as MySQL literals."""
    text = value.cast("string")
    if not isinstance(dtype, T.NumericType):
        for raw, escaped in ESCAPED if isinstance(dtype, T.StringType) else ():
            text = F.replace(text, F.lit(raw), F.lit(escaped))
        text = F.concat(F.lit("'"), text, F.lit("'"))
    return F.coalesce(text, F.lit("NULL"))


def site_prefixes(catalog: DataFrame) -> DataFrame:
    """Per site with production tables, the first of its table prefixes in binary order."""
    return catalog.filter(F.col("env") == "production").groupBy("site").agg(F.min("db_prefix").alias("prefix"))


def _fields(name: str) -> list[T.StructField]:
    return [f for f in SCHEMAS[name].fields if f.name != "site"]


def dump_lines(tables: Mapping[str, DataFrame], prefixes: DataFrame) -> DataFrame:
    """The lines of all dumps: ``site``, where a line goes (``part``, ``id``, ``hash``) and its text ``value``."""
    parts = []
    for part, (name, df) in enumerate(tables.items()):
        suffix, key = DUMPED[name]
        table = F.concat(F.lit("`"), F.coalesce("prefix", F.lit("wp_")), F.lit(f"{suffix}`"))
        columns = ",\n".join(f"  `{f.name}` {MYSQL_TYPES[f.dataType]}" for f in _fields(name))
        created = F.concat(F.lit(SETTINGS if part == 0 else ""), F.lit("DROP TABLE IF EXISTS "), table, F.lit(";\nCREATE TABLE "), table,
                           F.lit(f" (\n{columns}\n) DEFAULT CHARSET=utf8mb4;"))
        values = F.concat_ws(",", *(sql_literal(F.col(f.name), f.dataType) for f in _fields(name)))
        rows = df.join(prefixes, "site", "left").select(
            "site", F.lit(part).alias("part"), F.coalesce(F.col(key), F.lit(0)).alias("id"),
            F.concat(F.lit("INSERT INTO "), table, F.lit(" VALUES ("), values, F.lit(");")).alias("value"))
        sites = reduce(DataFrame.unionByName, [t.select("site") for t in tables.values()]).distinct()
        first = sites.join(prefixes, "site", "left").select("site", F.lit(part).alias("part"), F.lit(-1 << 63).alias("id"),
                                                            created.alias("value"))
        parts += [first, rows]
    return reduce(DataFrame.unionByName, parts).withColumn("hash", F.xxhash64("value"))


def table_figures(df: DataFrame, name: str) -> DataFrame:
    """Per site: rows, NULL cells, bytes of text and a checksum over all values of a table."""
    fields = _fields(name)
    nulls = reduce(lambda a, b: a + b, [F.col(f.name).isNull().cast("long") for f in fields])
    text = reduce(lambda a, b: a + b, [F.coalesce(F.octet_length(f.name), F.lit(0)).cast("long") for f in fields
                                       if isinstance(f.dataType, T.StringType)])
    values = F.xxhash64(*(x for f in fields for x in (F.col(f.name), F.col(f.name).isNull())))
    return df.groupBy("site").agg(F.count("*").alias("rows"), F.sum(nulls).alias("null_cells"), F.sum(text).alias("text_bytes"),
                                  F.sum(values.cast("decimal(38,0)")).alias("checksum"))


def write_sql_dumps(tables: Mapping[str, DataFrame], catalog: DataFrame, out: str) -> None:
    """Write one dump per site below the new folder ``out``; exactly repeated rows are written once."""
    order = ["site", "part", "id", "hash"]
    # Equal lines meet in one range, so dropping repeats needs no further shuffle.
    (dump_lines(tables, site_prefixes(catalog)).repartitionByRange(*order).distinct().sortWithinPartitions(*order)
     .select("site", "value").write.partitionBy("site").text(out))


def check_sql_dumps(spark: SparkSession, tables: Mapping[str, DataFrame], catalog: DataFrame, out: str) -> DataFrame:
    """Per site and table, what the dumps below ``out`` hold, read back from them.

    Raises :class:`DumpMismatch` if that differs from the distinct rows of
    ``tables`` in number, NULLs, bytes or any value.
    """
    prefixes = site_prefixes(catalog)
    known = {"wp_", *(r.prefix for r in prefixes.select("prefix").distinct().collect())}
    parts = []
    for name, df in tables.items():
        schema = T.StructType(_fields(name))
        figures = [table_figures(x, name).select("site", F.struct("rows", "null_cells", "text_bytes", "checksum").alias(side))
                   for side, x in (("found", read_sql_dump(spark, out, DUMPED[name][0], schema, prefixes=sorted(known))),
                                   ("wanted", df.distinct()))]
        parts.append(figures[0].join(figures[1], "site", "full").select("site", F.lit(DUMPED[name][0]).alias("suffix"), "found", "wanted"))
    both = reduce(DataFrame.unionByName, parts).join(prefixes, "site", "left").select(
        "site", F.concat(F.coalesce("prefix", F.lit("wp_")), "suffix").alias("table_name"), "found", "wanted")
    path = f"{out.rstrip('/')}-figures"
    both.write.parquet(path)
    both = spark.read.parquet(path)
    wrong = both.filter(~F.col("found").eqNullSafe(F.col("wanted"))).select("site", "table_name").limit(10).collect()
    if wrong:
        raise DumpMismatch("the dump differs from the tables in " + ", ".join(f"{r.site}: {r.table_name}" for r in wrong))
    return both.select("site", "table_name", "found.rows", "found.null_cells", "found.text_bytes")


def export_sql_dumps(spark: SparkSession, tables: Mapping[str, DataFrame], catalog: DataFrame, out: str) -> DataFrame:
    """Write every site's tables as a MySQL dump, read it back, and report rows, NULLs and bytes of text per table.

    ``out`` gets the folder ``dumps``. A dump that does not hold exactly what
    it was written from fails the run.
    """
    dumps = os.path.join(out, "dumps")
    write_sql_dumps(tables, catalog, dumps)
    return check_sql_dumps(spark, tables, catalog, dumps)
