"""Error-log triage of recorded leave-one-out plugin trials.

Each trial row holds its whole error log as ``log_lines``; lines are
picked inside the row with higher-order functions, so finding a trial's
first fatal lines needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text marking a PHP fatal error line (case-sensitive).
FATAL_MARK = "Fatal error"
#: Plugins never blamed by the trials: security, spam and backup tools.
DEFAULT_SKIP = ("wordfence", "akismet", "updraftplus")
#: Fatal lines kept per trial: more for the baseline run.
BASELINE_LINES, TRIAL_LINES = 3, 2


def fatal_entries(log_lines: Column) -> Column:
    """Array of (line_no, line) structs of the fatal lines, in log order; empty for NULL logs."""
    numbered = F.transform(F.coalesce(log_lines, F.array().cast("array<string>")),
                           lambda line, i: F.struct((i + 1).cast("bigint").alias("line_no"), line.alias("line")))
    return F.filter(numbered, lambda e: F.coalesce(e["line"].contains(FATAL_MARK), F.lit(False)))


def fatal_count(log_lines: Column) -> Column:
    return F.size(fatal_entries(log_lines)).cast("bigint")


def fatal_error_lines(trials: DataFrame) -> DataFrame:
    """The first fatal lines of each trial's log: three for the baseline (trial 0), two otherwise."""
    n = F.when(F.col("trial") == 0, F.lit(BASELINE_LINES)).otherwise(F.lit(TRIAL_LINES))
    firsts = F.slice(fatal_entries(F.col("log_lines")), 1, n)
    return (trials.select("site", "trial", F.explode(firsts).alias("e"))
            .select("site", "trial", F.col("e.line_no").alias("line_no"), F.col("e.line").alias("line")))


def signature(line: Column) -> Column:
    """A message signature: the leading ``[...]`` stamp and the white space after it removed, digit runs as N."""
    return F.regexp_replace(F.regexp_replace(line, r"^\[[^\]]*\]\s*", ""), "[0-9]+", "N")


def fatal_error_summary(trials: DataFrame) -> DataFrame:
    """Per site and message signature: fatal lines, distinct trials having it, and the first such trial."""
    lines = trials.select("site", "trial", F.explode(fatal_entries(F.col("log_lines"))).alias("e"))
    per_trial = lines.groupBy("site", signature(F.col("e.line")).alias("signature"), "trial").agg(
        F.count(F.lit(1)).alias("n"))
    return per_trial.groupBy("site", "signature").agg(
        F.sum("n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).cast("bigint").alias("trials"),
        F.min("trial").alias("first_trial"))


def _clean_sites(trials: DataFrame) -> DataFrame:
    """The sites whose trial 0 was reachable and logged no fatal line, as ``clean_site``."""
    clean = (F.col("trial") == 0) & F.col("reachable") & (fatal_count(F.col("log_lines")) == 0)
    return trials.filter(clean).select(F.col("site").alias("clean_site")).distinct()


def isolate_culprits(trials: DataFrame, skip: Sequence[str] = DEFAULT_SKIP) -> DataFrame:
    """Label each non-baseline trial of sites whose baseline fails; 'culprit' plugins clear the fatal error.

    A trial is 'deactivate_failed' if the plugin could not be switched
    off, 'unreachable' if the site did not answer, 'still_failing' if a
    fatal line remains, else 'culprit'. Every culprit is reported.
    """
    counted = trials.select("site", "trial", "plugin", "deactivated", "reachable",
                            fatal_count(F.col("log_lines")).alias("fatal_lines"))
    tried = counted.filter((F.col("trial") != 0) & ~F.coalesce(F.col("plugin").isin(list(skip)), F.lit(False)))
    rows = tried.join(_clean_sites(trials), F.col("site").eqNullSafe(F.col("clean_site")), "left_anti")
    verdict = (F.when(F.col("deactivated") == F.lit(False), "deactivate_failed")
               .when(F.col("reachable") == F.lit(False), "unreachable")
               .when(F.col("fatal_lines") > 0, "still_failing")
               .otherwise("culprit"))
    return rows.select("site", "trial", "plugin", "fatal_lines", verdict.alias("verdict"))


def plugin_diagnostics(trials: DataFrame, skip: Sequence[str] = DEFAULT_SKIP) -> DataFrame:
    """Per site: baseline state, sorted distinct culprits, trials analysed and the baseline's first fatal lines."""
    base = trials.filter(F.col("trial") == 0).groupBy("site").agg(F.first(F.struct(
        F.col("reachable").alias("reachable"),
        fatal_count(F.col("log_lines")).alias("fatal"),
        F.transform(F.slice(fatal_entries(F.col("log_lines")), 1, BASELINE_LINES), lambda e: e["line"]).alias("lines"),
    )).alias("b"))
    verdicts = isolate_culprits(trials, skip).groupBy("site").agg(
        F.array_sort(F.array_distinct(F.collect_list(F.when(F.col("verdict") == "culprit", F.col("plugin")))))
        .alias("culprits"),
        F.count(F.lit(1)).cast("bigint").alias("trials_run"))
    sites = trials.select("site").distinct()
    state = (F.when(F.col("b").isNull(), "missing").when(~F.coalesce(F.col("b.reachable"), F.lit(False)), "unreachable")
             .when(F.col("b.fatal") > 0, "fatal").otherwise("clean"))
    empty = F.array().cast("array<string>")
    return (sites.join(base, "site", "left").join(verdicts, "site", "left")
            .select("site", state.alias("baseline_state"),
                    F.coalesce("culprits", empty).alias("culprits"),
                    F.coalesce("trials_run", F.lit(0)).cast("bigint").alias("trials_run"),
                    F.coalesce("b.lines", empty).alias("baseline_fatal")))
