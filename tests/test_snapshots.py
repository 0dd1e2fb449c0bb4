"""Snapshots, publishing, restore, compaction, merge and dump reading."""

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sitelake.schemas import SCHEMAS
from sitelake.sources import snapshots
from sitelake.sources.sql_dump import parse_values, read_sql_dump
from sitelake.sources.tables import read_table

AS_OF = datetime(2024, 1, 31)


def test_snapshot_holds_exactly_its_input_and_is_never_overwritten(spark, data_dir):
    meta = read_table(spark, os.path.join(data_dir, "odd"), "site_postmeta")
    root = tempfile.mkdtemp(prefix="snap-")
    counts = snapshots.snapshot_tables(spark, {"site_postmeta": meta}, root, "backup", AS_OF)
    snap_path = os.path.join(root, "backup", "20240131T000000Z", "site_postmeta")
    back = snapshots.read_written(spark, snap_path, SCHEMAS["site_postmeta"])
    assert back.exceptAll(meta).count() == 0 and meta.exceptAll(back).count() == 0
    assert counts.agg(F.sum("rows")).first()[0] == meta.count()
    with pytest.raises(Exception):
        snapshots.snapshot_tables(spark, {"site_postmeta": meta}, root, "backup", AS_OF)


def test_restore_skips_empty_or_unreadable_snapshots(spark, data_dir):
    opts = read_table(spark, os.path.join(data_dir, "sf0.001"), "site_options")
    work = tempfile.mkdtemp(prefix="restore-")
    old = snapshots.write_table(opts.filter(F.col("site") != "harbor-gazette"), os.path.join(work, "old"))
    snapshots.publish(spark, "site_options", old, env="t_restore")
    empty = snapshots.write_table(opts.limit(0), os.path.join(work, "empty"))
    out = snapshots.restore_tables(spark, {"site_options": empty}, work, env="t_restore").first()
    assert (out.restored, out.rows_after) == (False, opts.filter(F.col("site") != "harbor-gazette").count())
    out = snapshots.restore_tables(spark, {"site_options": os.path.join(work, "missing")}, work, env="t_restore").first()
    assert out.restored is False
    full = snapshots.write_table(opts, os.path.join(work, "full"))
    out = snapshots.restore_tables(spark, {"site_options": full}, work, env="t_restore").first()
    assert (out.restored, out.rows_after) == (True, opts.count())
    assert snapshots.current(spark, "site_options", "t_restore").count() == opts.count()


def test_compaction_keeps_rows_and_writes_few_files(spark, data_dir):
    meta = read_table(spark, os.path.join(data_dir, "odd"), "site_postmeta").repartition(16)
    root = tempfile.mkdtemp(prefix="compact-")
    row = snapshots.compact_tables(spark, {"site_postmeta": meta}, root, target_bytes=64 * 1024 * 1024).first()
    assert row.rows_before == row.rows_after == meta.count()
    table_dir = os.path.join(root, "site_postmeta")
    written = os.path.join(table_dir, os.listdir(table_dir)[0])
    back = snapshots.read_written(spark, written, meta.schema)
    assert back.exceptAll(meta).count() == 0 and meta.exceptAll(back).count() == 0
    for site_dir in os.listdir(written):
        if site_dir.startswith("site="):
            files = [f for f in os.listdir(os.path.join(written, site_dir)) if f.endswith(".parquet")]
            assert len(files) == 1


def test_compaction_of_many_files_leaves_at_most_one_small_file_per_site(spark, data_dir, tmp_path):
    posts = read_table(spark, os.path.join(data_dir, "sf0.01"), "site_posts")
    sites = [r.site for r in posts.select("site").distinct().orderBy("site").limit(8).collect()]
    hot = posts.withColumn("site", F.when(F.col("site").isin(sites[1:]), F.col("site")).otherwise(sites[0]))
    hot.repartition(12).write.parquet(str(tmp_path / "in"))
    table, target = spark.read.schema(posts.schema).parquet(str(tmp_path / "in")), 64 * 1024
    # By default adaptive execution joins partitions under 1 MB, more than this table has.
    with snapshots.session_conf(spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}):
        snapshots.compact_tables(spark, {"site_posts": table}, str(tmp_path / "out"), target_bytes=target)
    folders = list((tmp_path / "out").glob("site_posts/*/site=*"))
    sizes = {f.name: [p.stat().st_size for p in f.glob("*.parquet")] for f in folders}
    assert len(sizes) == 8 and len(sizes[f"site={sites[0]}"]) > 1
    assert all(sum(size < target / 4 for size in of_site) <= 1 for of_site in sizes.values())


def test_landing_refuses_undeclared_columns_and_reuses_the_folder_after_a_stopped_run(spark, data_dir, tmp_path):
    source = read_table(spark, os.path.join(data_dir, "odd"), "site_postmeta")
    source.write.parquet(str(tmp_path / "good" / "site_postmeta.parquet"))
    (tmp_path / "lake" / "site_postmeta" / "landed").mkdir(parents=True)
    for _ in range(2):
        snapshots.ingest_site_tables(spark, str(tmp_path / "good"), str(tmp_path / "lake"), ("site_postmeta",), "landed")
    assert {p.name for p in (tmp_path / "lake" / "site_postmeta").iterdir()} == {"landed", "landed.1"}
    source.withColumn("added", F.lit(1)).write.parquet(str(tmp_path / "bad" / "site_postmeta.parquet"))
    with pytest.raises(ValueError, match="added"):
        snapshots.ingest_site_tables(spark, str(tmp_path / "bad"), str(tmp_path / "lake"), ("site_postmeta",), "other")


def test_merge_replaces_exported_sites_and_is_idempotent(spark, data_dir):
    opts = read_table(spark, os.path.join(data_dir, "sf0.001"), "site_options")
    export = opts.filter((F.col("site") == "harbor-gazette") & ~F.col("option_name").startswith("_transient"))
    once = snapshots.merge_sites(opts, export)
    twice = snapshots.merge_sites(once, export)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.filter(F.col("site") != "harbor-gazette").exceptAll(
        opts.filter(F.col("site") != "harbor-gazette")).count() == 0
    assert once.filter(F.col("site") == "harbor-gazette").count() == export.count()


def test_dump_values_parse_with_escapes():
    # Made-up dump statement with quotes, backslashes, newlines, NUL, NULL and multi-byte text.
    stmt = "INSERT INTO `wp_options` VALUES (1,'a\\'b','x\\\\y\\nz',NULL),(2,'\\0é','it''s',-1.5e3),(3,0x41,'',2);"
    assert parse_values(stmt) == [["1", "a'b", "x\\y\nz", None], ["2", "\x00é", "it's", "-1.5e3"],
                                  ["3", "A", "", "2"]]


def test_dump_files_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="dump-")
    site_dir = os.path.join(folder, "site=alpha")
    os.makedirs(site_dir)
    # Made-up dump of one site: comments, DDL, then two INSERT statements.
    with open(os.path.join(site_dir, "dump.sql"), "w", encoding="utf-8") as fh:
        fh.write("-- MySQL dump\n/*!40101 SET NAMES utf8mb4 */;\nCREATE TABLE `wp_options` (x int);\n"
                 "-- Dumping data\nINSERT INTO `wp_options` VALUES (1,'home','https://a.example','yes'),"
                 "(2,'note','line1\\nline2; still one value','no');\n"
                 "INSERT INTO `wp_users` VALUES (9,'x');\n"
                 "INSERT INTO `wp_options` VALUES (3,'multi','Grüße 東京 \\'q\\'',NULL);\n")
    body = type(SCHEMAS["site_options"])([f for f in SCHEMAS["site_options"].fields if f.name != "site"])
    rows = sorted(tuple(r) for r in read_sql_dump(spark, folder, "options", body).collect())
    assert rows == [("alpha", 1, "home", "https://a.example", "yes"),
                    ("alpha", 2, "note", "line1\nline2; still one value", "no"),
                    ("alpha", 3, "multi", "Grüße 東京 'q'", None)]


def test_landing_checks_schemas_and_is_idempotent(spark, data_dir):
    landing = tempfile.mkdtemp(prefix="landing-")
    src = read_table(spark, os.path.join(data_dir, "odd"), "site_postmeta")
    src.write.parquet(os.path.join(landing, "site_postmeta.parquet"))
    lake = tempfile.mkdtemp(prefix="lake-")
    first = snapshots.ingest_site_tables(spark, landing, lake, ("site_postmeta",), "landed").first()
    assert first.rows_out == src.distinct().count() and first.duplicates_removed == first.rows_in - first.rows_out
    again = snapshots.ingest_site_tables(spark, landing, lake, ("site_postmeta",), "landed").first()
    assert tuple(again) == tuple(first)
    assert len([d for d in os.listdir(os.path.join(lake, "site_postmeta"))]) == 1
    wrong = tempfile.mkdtemp(prefix="landing-bad-")
    src.withColumn("meta_id", F.col("meta_id").cast("string")).write.parquet(
        os.path.join(wrong, "site_postmeta.parquet"))
    with pytest.raises(ValueError, match="meta_id"):
        snapshots.ingest_site_tables(spark, wrong, tempfile.mkdtemp(prefix="lake-"), ("site_postmeta",), "landed")


def test_sql_dump_keeps_comment_marks_in_values_and_skips_similar_tables(spark, tmp_path):
    # The settings are made up for the test.
    text = "/* head */ body{} -- # ; x"
    (tmp_path / "a.sql").write_text(
        f"-- one\n/* two\nlines */\nINSERT INTO `wp_options` VALUES (1,'css','{text}','yes');\n"
        "INSERT INTO `wp_plugin_options` VALUES (2,'other','x','yes');\n")
    body = "option_id long, option_name string, option_value string, autoload string"
    from pyspark.sql import types as T
    rows = read_sql_dump(spark, str(tmp_path), "options", T._parse_datatype_string(body)).collect()
    assert [tuple(r) for r in rows] == [("a", 1, "css", text, "yes")]
