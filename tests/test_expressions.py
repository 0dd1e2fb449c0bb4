"""Column expressions against hand-worked values."""

from datetime import datetime

from pyspark.sql import functions as F

from sitelake.functions.exprs import glob_regex, human_bytes, loose_number, matches_any_glob, url_path
from sitelake.operators.cdn import cache_status, extension, probe_status


def values(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_loose_number_reads_the_leading_number(spark):
    rows = [("1700000000:1",), ("abc",), ("",), (" 12x",), ("1e3z",), (None,), ("-5",), (".5x",), ("1.",)]
    got = values(spark, rows, "v string", loose_number("v"))
    assert got == [1700000000.0, 0.0, 0.0, 12.0, 1000.0, None, -5.0, 0.5, 1.0]


def test_like_underscore_is_a_wildcard_and_case_is_ignored(spark):
    rows = [("xseopress_decoy",), ("_SEOPRESS_a",), ("seopress_a",), (None,)]
    got = values(spark, rows, "k string", F.coalesce(F.col("k").ilike("_seopress_%"), F.lit(False)))
    assert got == [True, True, False, False]


def test_globs_match_whole_names_case_sensitively(spark):
    assert glob_regex("*.pdf") == r"^.*\.pdf$"
    rows = [("a.pdf",), ("a.PDF",), ("a.pdf.txt",), ("wordpress-shop",), ("site-12",)]
    got = values(spark, rows, "n string", matches_any_glob("n", ["*.pdf", "*-1?"]))
    assert got == [True, False, False, False, True]
    got = values(spark, [("ab",), ("cb",), ("xb",)], "n string", matches_any_glob("n", ["[a-c]b", "[!a-z]q"]))
    assert got == [True, True, False]


def test_human_bytes_rounds_like_printf(spark):
    rows = [(1023,), (1024,), (1152,), (1048576,), (1610612736,)]
    got = values(spark, rows, "b long", human_bytes("b"))
    assert got == ["1023 B", "1.00 KB", "1.12 KB", "1.00 MB", "1.50 GB"]


def test_url_path_needs_scheme_host_and_valid_escapes(spark):
    rows = [("https://a.example/x/y.css?v=1",), ("https://a.example",), ("//a.example/x.css",), ("not a url",),
            ("",), ("https://a.example/%zz",), ("http://[bad-host/1",), ("https://a.example/niño.JPG",)]
    got = values(spark, rows, "u string", url_path("u"))
    assert got == ["/x/y.css", "", None, None, None, None, None, "/niño.JPG"]
    ext = values(spark, [("/a/b.tar.GZ",), ("/a.b/c",), ("/",), (None,)], "p string", extension(F.col("p")))
    assert ext == ["gz", None, None, None]


def test_cache_status_header_is_found_in_any_case_and_spacing(spark):
    rows = [("content-type: text/html\r\nCf-Cache-Status:dynamic\r\nserver: edge",),
            ("CF-CACHE-STATUS :  hit \r\n",), ("x: 1\ncf-cache-status: NONE",), ("x: 1",),
            ("cf-cache-status: HIT\r\ncf-cache-status: MISS",)]
    got = values(spark, rows, "h string", cache_status(F.col("h")))
    assert got == ["DYNAMIC", "HIT", None, None, "HIT"]
    got = values(spark, [("cf-cache-status: hit-ish",), ("cf-cache-status: x",)], "h string", probe_status(F.col("h")))
    assert got == ["HIT", None]


def test_as_of_literals_do_not_depend_on_session_zone(spark):
    from sitelake.functions.exprs import epoch_seconds, instant, utc_date
    assert epoch_seconds(datetime(2024, 1, 31)) == 1706659200
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = spark.range(1).select(F.unix_seconds(instant(datetime(2024, 1, 31))).alias("s"),
                                    utc_date(instant(datetime(2024, 1, 31, 1))).alias("d")).first()
        assert row["s"] == 1706659200 and str(row["d"]) == "2024-01-31"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_partition_settings_scale_with_input():
    from sitelake.session import partition_settings
    small = partition_settings(10 * 1024 ** 2)
    big = partition_settings(100 * 1024 ** 4)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (256 * 1024 ** 2)
    assert big["spark.sql.files.maxPartitionBytes"] == str(256 * 1024 ** 2)
