"""The health report: made-up findings worked out by hand, and its parts over the given tables."""

import os
from decimal import Decimal

from sitelake.jobs import catalog, health
from sitelake.operators.health import site_health


def test_counts_add_up_and_problems_are_named(spark):
    def found(measure, kind, *rows):
        return spark.createDataFrame(rows, f"site string, {measure} {kind}")

    findings = {
        "database_mb": found("database_mb", "decimal(18,2)", ("a", Decimal("1.50")), ("a", Decimal("1.50"))),
        "removable_rows": found("removable_rows", "long", ("a", 0), ("b", 2), (None, 1)),
        "failed_actions": found("failed_actions", "int", ("b", 1), ("b", 1)),
        "url_mismatch": found("url_mismatch", "boolean", ("a", False), ("b", True), ("A", None)),
        "cdn_verdict": found("cdn_verdict", "string", ("a", "OK"), ("b", "FAIL")),
        "culprits": found("culprits", "array<string>", ("a", []), ("b", ["x", "y"])),
    }
    got = {r.site: tuple(r)[1:] for r in site_health(findings, [spark.createDataFrame([("c",), ("c",)], "site string")]).collect()}
    assert got == {
        "a": (Decimal("1.50"), 0, 0, 0, 0, False, "OK", [], []),
        "A": (0, 0, 0, 0, 0, None, None, [], []),
        "b": (0, 2, 2, 0, 0, True, "FAIL", ["x", "y"],
              ["cdn_verdict", "culprits", "failed_actions", "removable_rows", "url_mismatch"]),
        "c": (0, 0, 0, 0, 0, None, None, [], []),
        None: (0, 1, 0, 0, 0, None, None, [], ["removable_rows"]),
    }
