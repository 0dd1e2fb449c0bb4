"""Dumps, published environments, table drops, snapshot comparison and revisions. All rows are made up for the tests."""

import os
import tempfile
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sitelake.operators import diff
from sitelake.plans import revisions, tables
from sitelake.schemas import SCHEMAS
from sitelake.sources import environments, sql_export
from sitelake.sources.sql_dump import read_sql_dump
from sitelake.sources.tables import empty_table

AS_OF = datetime(2024, 1, 31)


def options(spark, *rows):
    return spark.createDataFrame([(site, n, name, value, "yes") for site, n, name, value in rows], SCHEMAS["site_options"])


def post(site, number, parent=0, kind="post", date=None):
    return (site, number, 1, date, None, "publish", kind, "t", "n", "c", "g", parent)


@pytest.fixture
def catalog(spark):
    size = {"posts": 9, "options": 5, "cache_log": 7, "users": 1}
    return spark.createDataFrame([(s, "production", p, p + t, "BASE TABLE", "InnoDB", 1, mb << 20, 0)
                                  for s, p in (("a", "wp_"), ("b", "x_")) for t, mb in size.items()], SCHEMAS["site_tables"])


VALUES = ["", None, "it's \"quoted\"", "back\\slash \\n \\' \\", "line\nbreak\r\n\ttab", "nul\x00 and \x1a", ";\nINSERT INTO `wp_options` VALUES (1);\n",
          "größe 🎉 \u2028", "%_\\%\\_", "NULL", "--", "/* x */", "'", "\\"]


def test_dumps_hold_every_value(spark, catalog):
    rows = [(s, k, f"n{k}", v) for s in ("a", "b", "no prefix") for k, v in enumerate(VALUES)]
    given = {"site_options": options(spark, *rows, *rows[:5]),
             "site_posts": spark.createDataFrame([post("a", 1, date=datetime(2024, 1, 2, 3, 4, 5, 678901)), post("a", None)], SCHEMAS["site_posts"])}
    out = tempfile.mkdtemp(prefix="dumps-")
    found = {(r.site, r.table_name): tuple(r)[2:] for r in sql_export.export_sql_dumps(spark, given, catalog, out).collect()}
    text = sum(len(v.encode()) for v in VALUES if v) + sum(len(f"n{k}yes") for k in range(len(VALUES)))
    assert found == {("a", "wp_options"): (14, 1, text), ("b", "x_options"): (14, 1, text), ("no prefix", "wp_options"): (14, 1, text),
                     ("a", "wp_posts"): (2, 4, 2 * len("publishposttncg"))}
    schema = SCHEMAS["site_options"]
    back = read_sql_dump(spark, os.path.join(out, "dumps"), "options", type(schema)(schema.fields[1:]), prefixes=("wp_", "x_"))
    assert Counter(map(tuple, back.collect())) == Counter((*r, "yes") for r in rows)
    files = sorted(os.listdir(os.path.join(out, "dumps", "site=a")))
    dump = "".join(open(os.path.join(out, "dumps", "site=a", f), encoding="utf-8", newline="").read() for f in files if f.endswith(".txt"))
    assert dump.startswith("SET NAMES") and dump.index("CREATE TABLE `wp_options`") < dump.index("INSERT INTO `wp_options`")


def test_a_dump_that_lacks_rows_fails_the_run(spark, catalog):
    out = os.path.join(tempfile.mkdtemp(prefix="dumps-"), "dumps")
    sql_export.write_sql_dumps({"site_options": options(spark, ("a", 1, "x", "1"))}, catalog, out)
    with pytest.raises(sql_export.DumpMismatch, match="a: wp_options"):
        sql_export.check_sql_dumps(spark, {"site_options": options(spark, ("a", 1, "x", "2"))}, catalog, out)


def test_an_environment_changes_as_a_whole_or_not_at_all(spark):
    place = tempfile.mkdtemp(prefix="env-")
    content = lambda n: {"site_options": options(spark, *[("a", k, "x", str(n)) for k in range(n)]),
                         "site_posts": spark.createDataFrame([post("a", k) for k in range(n)], SCHEMAS["site_posts"])}
    rows = lambda: {t: df.count() for t, df in environments.current_tables(spark.newSession(), place).items()}
    assert rows() == {} and not environments.go_back(spark, place).published
    assert environments.publish(spark, place, "one", content(1)).published
    assert not environments.go_back(spark, place).published
    assert environments.publish(spark, place, "two", content(2)).published
    broken = content(3)
    broken["site_posts"] = broken["site_posts"].withColumn("site", F.raise_error(F.lit("made-up failure")).cast("string"))
    failed = environments.publish(spark, place, "three", broken)
    assert not failed.published and "made-up failure" in failed.cause
    empty = environments.publish(spark, place, "four", content(4) | {"site_posts": empty_table(spark, "site_posts")})
    assert (empty.published, empty.cause) == (False, "no rows in site_posts")
    assert rows() == {"site_options": 2, "site_posts": 2}
    assert environments.go_back(spark, place).published
    assert rows() == {"site_options": 1, "site_posts": 1} and environments.current_version(spark, place).name == "one"
    assert environments.publish(spark, place, "five", content(5)).published and environments.go_back(spark, place).published
    assert environments.current_version(spark, place).name == "one"


def test_dropped_tables_can_be_restored(spark, catalog):
    data = {t: empty_table(spark, t) for t in tables.DATA_TABLES.values()} | {
        "site_options": options(spark, ("a", 1, "x", "1"), ("a", 1, "x", "1"), ("b", 1, "x", None)),
        "site_posts": spark.createDataFrame([post("a", 1), post("c", 1)], SCHEMAS["site_posts"])}
    out = tempfile.mkdtemp(prefix="drops-")
    found = tables.drop_tables_with_backup(spark, catalog, data, AS_OF, out, [1, 3], force=True)
    assert {tuple(r)[1:] for r in found.collect()} == {
        ("a", "wp_posts", 1, 1, True, 0), ("a", "wp_options", 2, 2, True, 0), ("a", "wp_users", 0, 0, False, 0),
        ("b", "x_posts", 0, 0, True, 0), ("b", "x_options", 1, 1, True, 0), ("b", "x_users", 0, 0, False, 0)}
    stored = lambda side, t: Counter(map(tuple, spark.read.parquet(os.path.join(out, side, "20240131T000000Z", t)).select(*data[t].columns).collect()))
    for t in ("site_options", "site_posts"):
        assert stored("before_drop/backup", t) == Counter(map(tuple, data[t].collect()))
    assert [r[0] for r in stored("after_drop/data", "site_posts")] == ["c"]
    outcome = spark.read.parquet(os.path.join(out, "reports", "drop_outcome")).collect()
    assert {tuple(r) for r in outcome} == {("a", 2, 0), ("b", 2, 0)}


def test_a_backup_has_no_more_files_with_more_sites(spark):
    data = {"site_options": options(spark, *[(f"s{k}", 1, "x", "1") for k in range(40)], ("", 1, "x", "1"), (None, 1, "x", "1"))}
    stored = tables.back_up(spark, data, AS_OF, tempfile.mkdtemp(prefix="files-")).read(spark, "site_options")
    assert len(stored.inputFiles()) <= 8
    assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, data["site_options"].collect()))


def test_an_environment_has_no_more_files_with_more_sites(spark):
    place, content = tempfile.mkdtemp(prefix="env-"), options(spark, *[(f"{k}", 1, "x", "1") for k in range(40)], ("", 1, "x", "1"))
    assert environments.publish(spark, place, "one", {"site_options": content}).published
    stored = environments.current_tables(spark, place)["site_options"]
    assert len(stored.inputFiles()) <= 8
    assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, content.collect()))


def test_a_failed_backup_drops_nothing(spark, catalog, monkeypatch):
    data, out = {"site_options": options(spark, ("a", 1, "x", "1"), ("b", 1, "x", "1"))}, tempfile.mkdtemp(prefix="drops-")
    whole = tables.write_snapshot
    monkeypatch.setattr(tables, "write_snapshot", lambda given, *rest: whole({t: df.filter("site = 'a'") for t, df in given.items()}, *rest))
    with pytest.raises(tables.BackupFailed, match="'site': 'b'"):
        tables.drop_tables_with_backup(spark, catalog, data, AS_OF, out, "all-safe")
    assert os.listdir(out) == ["before_drop"]


def test_snapshots_are_compared_row_by_row(spark):
    old = options(spark, ("a", 1, "same", "1"), ("a", 1, "same", "1"), ("a", 2, "gone", None), ("a", 3, "null", None), ("a", 4, "case", "x"), ("b", 1, "same", "1"))
    new = options(spark, ("a", 1, "same", "1"), ("a", 3, "null", ""), ("a", 4, "case", "X"), ("c", 1, "same", "1"), ("c", 1, "same", "1"), (None, 1, "x", None))
    out = tempfile.mkdtemp(prefix="diff-")
    found = {tuple(r) for r in diff.snapshot_diff({"site_options": old}, {"site_options": new}, os.path.join(out, "d")).collect()}
    assert found == {("site_options", *r) for r in (("a", 0, 1, 2, 1), ("b", 0, 1, 0, 0), ("c", 1, 0, 0, 0), (None, 1, 0, 0, 0))}
    back = {tuple(r) for r in diff.snapshot_diff({"site_options": new}, {"site_options": old}).collect()}
    assert back == {(t, s, removed, added, changed, same) for t, s, added, removed, changed, same in found}
    written = spark.read.parquet(os.path.join(out, "d", "site_options")).select("site", "key", "kind").collect()
    assert {tuple(r) for r in written} == {("a", "gone", "removed"), ("a", "null", "changed"), ("a", "case", "changed"), ("b", "same", "removed"),
                                           ("c", "same", "added"), (None, "x", "added")}


def test_surplus_revisions_go_with_their_meta(spark):
    day = lambda d: datetime(2024, 1, d)
    made = [post("a", 10, 1, "revision", day(3)), post("a", 11, 1, "Revision", day(3)), post("a", 12, 1, "revision", None),
            post("a", 13, 1, "revision", day(5)), post("a", 14, 0, "revision", day(1)), post("b", 10, 1, "revision", day(1)), post("a", 15, 1, "post", day(1))]
    posts = spark.createDataFrame(made, SCHEMAS["site_posts"])
    meta = spark.createDataFrame([("a", 1, 10, "k", "v"), ("a", 1, 10, "k", "v"), ("b", 2, 10, "k", "v"), ("a", 3, None, "k", "v"), ("a", 4, 13, "k", "v")],
                                 SCHEMAS["site_postmeta"])
    out = tempfile.mkdtemp(prefix="revisions-")
    found = revisions.trim_post_revisions(posts, meta, 2, os.path.join(out, "run"))
    assert {(r.site, r.ID, r["rank"], r.meta_rows) for r in found.collect()} == {("a", 10, 3, 2), ("a", 12, 4, 0)}
    assert sorted(map(str, found.collect())) == sorted(map(str, revisions.trim_post_revisions(posts, meta, 2).collect()))
    kept = [spark.read.parquet(os.path.join(out, "run", t)).select(*df.columns) for t, df in (("site_posts", posts), ("site_postmeta", meta))]
    assert {(r.site, r.ID) for r in kept[0].collect()} == {(m[0], m[1]) for m in made} - {("a", 10), ("a", 12)}
    assert {(r.site, r.meta_id) for r in kept[1].collect()} == {("b", 2), ("a", 3), ("a", 4)}
    assert revisions.trim_post_revisions(*kept, 2).count() == 0
