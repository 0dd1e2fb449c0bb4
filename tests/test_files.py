"""Upload selection windows, globs, includes and sync plans."""

from datetime import datetime

from pyspark.sql import functions as F

from sitelake.operators import files

AS_OF = datetime(2024, 1, 31)


def manifest(spark, rows):
    return spark.createDataFrame(rows, "site string, env string, path string, size long, mtime timestamp")


def test_windows_and_globs(spark):
    rows = [
        ("s", "production", "2024/01/a.jpg", 1, datetime(2024, 1, 30)),
        ("s", "production", "2023/12/b.PDF", 2, datetime(2023, 12, 20)),
        ("s", "production", "2023/12/c.pdf", 3, datetime(2023, 12, 20)),
        ("s", "production", "2023/11/d.zip", 4, datetime(2024, 1, 25)),
        ("s", "production", "2023/11/_e.png", 0, datetime(2024, 1, 24)),
        ("s", "production", "woocommerce_uploads/f.docx", 5, datetime(2024, 1, 29)),
        ("s", "staging", "2024/01/g.jpg", 6, datetime(2024, 1, 30)),
    ]
    m = manifest(spark, rows)

    def paths(**kw):
        return sorted(r.path for r in files.select_files(m, AS_OF, **kw).collect())

    assert files.month_folders(AS_OF) == ("2024/01/", "2023/12/")
    assert files.month_folders(datetime(2024, 1, 5)) == ("2024/01/", "2023/12/")
    assert paths(window="all") == ["2023/11/_e.png", "2023/12/b.PDF", "2024/01/a.jpg"]
    assert paths(window="week") == ["2024/01/a.jpg"]
    assert paths(window="week", excludes=()) == ["2023/11/d.zip", "2024/01/a.jpg", "woocommerce_uploads/f.docx"]
    assert paths(window="latest") == ["2023/12/b.PDF", "2024/01/a.jpg"]
    assert paths(window="all", include=["2023/"]) == ["2023/11/_e.png", "2023/12/b.PDF"]


def test_sync_plan_marks_files_and_keeps_target_only(spark):
    rows = [
        ("s", "production", "a", 1, datetime(2024, 1, 1)), ("s", "production", "b", 2, datetime(2024, 1, 1)),
        ("s", "production", "c", 3, datetime(2024, 1, 1)), ("s", "local", "a", 1, datetime(2024, 1, 1)),
        ("s", "local", "b", 9, datetime(2024, 1, 1)), ("s", "local", "z", 1, datetime(2024, 1, 1)),
        ("t", "production", "a", 1, datetime(2024, 1, 1)),
    ]
    plan = {(r.site, r.path): r.action for r in files.sync_plan(manifest(spark, rows)).collect()}
    assert plan == {("s", "a"): "same", ("s", "b"): "changed", ("s", "c"): "new"}
    only = files.target_only_files(manifest(spark, rows)).collect()
    assert [(r.env, r.path) for r in only] == [("local", "z")]
    sizes = {(r.env, r.entry): (r.bytes, r.files) for r in files.directory_sizes(manifest(spark, rows))
             .filter(F.col("site") == "s").collect()}
    assert sizes[("production", "a")] == (1, 1)
