"""Retention and referential cleanup of the site tables.

Each rule is a predicate or a join that marks rows a cleanup removes. The
same rules give dry-run counts (``mode="removed"``), the cleaned tables
(``mode="kept"``) and the labelled tables the cleanup plan writes. A row
whose predicate is NULL is kept, as a SQL ``DELETE`` keeps it.

All rules take one explicit ``as_of`` (naive UTC datetime) instead of
reading the clock, so a run is repeatable.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelake.functions.exprs import (
    cutoff, epoch_seconds, equals_any_ci, ilike_any, is_true, loose_number, ntz,
)

#: Option names of expiring cache entries' timeout rows (``_`` is a wildcard).
TRANSIENT_TIMEOUT_PATTERN = "_transient_timeout_%"
#: A timeout row ``_transient_timeout_X`` pairs with the value row ``_transient_X``.
TRANSIENT_VALUE_PREFIX = "_transient_"
TIMEOUT_NAME_PREFIX_LENGTH = len("_transient_timeout_")

#: Meta keys recording who edits a post and when.
EDIT_MARKER_KEYS = ("_edit_lock", "_edit_last")
#: Meta key patterns of cached and SEO plugin data.
PURGE_META_PATTERNS = ("_transient_%", "_site_transient_%", "_seopress_%")
#: Meta keys of plugin caches and flags known to bloat the table.
PURGE_META_KEYS = (
    "_jetpack_related_posts_cache",
    "_last_editor_used_jetpack",
    "_wpas_done_all",
    "dmc_show_full_article",
    "_dmc_show_full_article",
)
#: Plugin log tables (without the site's prefix) that a full cleanup empties.
TRUNCATE_TABLE_NAMES = (
    "seopress_content_analysis",
    "seopress_significant_keywords",
    "gravitysmtp_events",
    "ewwwio_images",
    "aiowps_events",
)
#: Job-queue states that the queue's own clean command removes once old.
FINISHED_ACTION_STATUSES = ("complete", "canceled")

def _select(df: DataFrame, mode: str, removed: Column) -> DataFrame:
    if mode == "removed":
        return df.filter(removed)
    if mode == "kept":
        return df.filter(~removed)
    raise ValueError(f"mode must be 'removed' or 'kept', not {mode!r}")


# --- options: expired transients -------------------------------------------------


def expired_timeout(as_of: datetime) -> Column:
    """Timeout rows of transients whose expiry epoch lies before ``as_of``."""
    return is_true(F.col("option_name").ilike(TRANSIENT_TIMEOUT_PATTERN)
                   & (loose_number("option_value") < F.lit(epoch_seconds(as_of))))


def label_transients(options: DataFrame, as_of: datetime) -> DataFrame:
    """``options`` plus ``role``: 'timeout' for expired timeout rows, 'value' for their paired
    value rows (same site, name compared ignoring case), NULL otherwise."""
    is_timeout = expired_timeout(as_of)
    value_keys = (
        options.filter(is_timeout)
        .select("site", F.lower(F.concat(F.lit(TRANSIENT_VALUE_PREFIX),
                                         F.expr(f"substr(option_name, {TIMEOUT_NAME_PREFIX_LENGTH + 1})")))
                .alias("_name_key"))
        .distinct()
        .withColumn("_paired", F.lit(True))
    )
    joined = options.withColumn("_name_key", F.lower("option_name")).join(value_keys, ["site", "_name_key"], "left")
    role = F.when(is_timeout, F.lit("timeout")).when(F.col("_paired"), F.lit("value"))
    return joined.withColumn("role", role).select(*options.columns, "role")


def expired_transients(options: DataFrame, as_of: datetime) -> DataFrame:
    """Expired timeout rows (role 'timeout') and the value rows deleted with them (role 'value')."""
    return (label_transients(options, as_of).filter(F.col("role").isNotNull())
            .select("site", "option_id", "option_name", "option_value", "role"))


# --- posts: stale auto-drafts ---------------------------------------------------


def stale_auto_draft(as_of: datetime, days: int = 7) -> Column:
    """Auto-drafts dated strictly before ``as_of - days`` (wall clock as stored)."""
    return is_true((F.lower("post_status") == "auto-draft") & (F.col("post_date") < ntz(cutoff(as_of, days))))


def stale_auto_drafts(posts: DataFrame, as_of: datetime, days: int = 7, mode: str = "removed") -> DataFrame:
    out = _select(posts, mode, stale_auto_draft(as_of, days))
    return out.select("site", "ID", "post_status", "post_date", "post_title") if mode == "removed" else out


# --- postmeta ---------------------------------------------------------------------


def stale_edit_marker(as_of: datetime, keys: Sequence[str] = EDIT_MARKER_KEYS, days: int = 7) -> Column:
    """Edit markers (``epoch:user`` text) whose leading number lies before the cutoff epoch."""
    return is_true(equals_any_ci("meta_key", keys)
                   & (loose_number("meta_value") < F.lit(epoch_seconds(cutoff(as_of, days)))))


def purge_pattern(patterns: Sequence[str] = PURGE_META_PATTERNS) -> Column:
    return ilike_any("meta_key", patterns)


def purge_key(keys: Sequence[str] = PURGE_META_KEYS) -> Column:
    return equals_any_ci("meta_key", keys)


def parent_keys(posts: DataFrame) -> DataFrame:
    """Distinct (site, post id) keys of existing posts, in the salted join key layout."""
    return (posts.select("site", F.col("ID").alias("_key")).distinct()
            .withColumn("_no_parent_id", F.lit(False)))


def salted_parent_key(postmeta: DataFrame) -> DataFrame:
    """``postmeta`` with a join key that spreads NULL parent ids over tasks.

    A NULL ``post_id`` is an orphan by definition; joining on it would send
    all such rows to the one task NULL keys hash to. Such rows join on their
    own ``meta_id`` with a flag no post carries, so they never match and are
    spread like any other key.
    """
    return (postmeta.withColumn("_no_parent_id", F.col("post_id").isNull())
            .withColumn("_key", F.coalesce(F.col("post_id"), F.col("meta_id"))))


def missing_parents(postmeta: DataFrame, posts: DataFrame) -> DataFrame:
    """Distinct (site, post id) keys that meta rows name and no post has, found from these two columns alone."""
    named = postmeta.where(F.col("site").isNotNull() & F.col("post_id").isNotNull()).select(
        "site", F.col("post_id").alias("_key"), F.lit(False).alias("_no_parent_id")).distinct()
    return named.join(parent_keys(posts), ["site", "_key", "_no_parent_id"], "left_anti")


def with_orphan_flag(postmeta: DataFrame, missing: DataFrame) -> DataFrame:
    """``postmeta`` plus ``_orphan``: no post of the same site has ``ID = post_id``.

    ``missing`` is what :func:`missing_parents` finds. Read from a written
    table it has a known size, and where that is small Spark sends it to the
    meta rows instead of shuffling those. NULL parent ids are salted (see
    :func:`salted_parent_key`).
    """
    joined = salted_parent_key(postmeta).join(missing.withColumn("_missing", F.lit(True)), ["site", "_key", "_no_parent_id"], "left")
    orphan = F.col("_no_parent_id") | F.col("site").isNull() | F.col("_missing").isNotNull()
    return joined.withColumn("_orphan", orphan).select(*postmeta.columns, "_orphan")


def meta_counts(postmeta: DataFrame, posts: DataFrame, flags: Mapping[str, Column]) -> DataFrame:
    """Per site and parent id: ``orphaned_postmeta`` and how many meta rows have each flag.

    The rows are counted before they meet the posts, so that neither keys nor
    values of the meta data are shuffled.
    """
    counts = postmeta.groupBy("site", "post_id").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(flag).alias(name) for name, flag in flags.items()])
    parents = posts.select("site", F.col("ID").alias("post_id")).distinct().withColumn("_parent", F.lit(True))
    return counts.join(parents, ["site", "post_id"], "left").select(
        "site", F.when(F.col("_parent").isNull(), F.col("_rows")).otherwise(0).alias("orphaned_postmeta"), *flags)


def orphaned_meta(postmeta: DataFrame, posts: DataFrame, mode: str = "removed") -> DataFrame:
    """Meta rows with no parent post on the same site; a NULL ``post_id`` is an orphan."""
    how = {"removed": "left_anti", "kept": "left_semi"}[mode]
    return (salted_parent_key(postmeta).join(parent_keys(posts), ["site", "_key", "_no_parent_id"], how)
            .select(*postmeta.columns))


def stale_edit_markers(postmeta: DataFrame, as_of: datetime, keys: Sequence[str] = EDIT_MARKER_KEYS,
                       days: int = 7, mode: str = "removed") -> DataFrame:
    return _select(postmeta, mode, stale_edit_marker(as_of, keys, days)).select(*postmeta.columns)


def purge_meta_patterns(postmeta: DataFrame, patterns: Sequence[str] = PURGE_META_PATTERNS,
                        mode: str = "removed") -> DataFrame:
    return _select(postmeta, mode, purge_pattern(patterns)).select(*postmeta.columns)


def purge_meta_keys(postmeta: DataFrame, keys: Sequence[str] = PURGE_META_KEYS, mode: str = "removed") -> DataFrame:
    return _select(postmeta, mode, purge_key(keys)).select(*postmeta.columns)


# --- job queue ----------------------------------------------------------------------


def failed_action() -> Column:
    return is_true(F.lower("status") == "failed")


def finished_action(as_of: datetime, days: int = 31) -> Column:
    return is_true(F.lower("status").isin(list(FINISHED_ACTION_STATUSES))
                   & (F.col("last_attempt_gmt") < ntz(cutoff(as_of, days))))


def failed_actions(actions: DataFrame, mode: str = "removed") -> DataFrame:
    out = _select(actions, mode, failed_action())
    cols = ("site", "action_id", "hook", "status", "scheduled_date_gmt", "last_attempt_gmt")
    return out.select(*cols) if mode == "removed" else out


def finished_actions(actions: DataFrame, as_of: datetime, days: int = 31, mode: str = "removed") -> DataFrame:
    out = _select(actions, mode, finished_action(as_of, days))
    return out.select("site", "action_id", "hook", "status", "last_attempt_gmt") if mode == "removed" else out


# --- catalog: plugin log tables -----------------------------------------------------


def truncatable(names: Sequence[str] = TRUNCATE_TABLE_NAMES, env: str = "production") -> Column:
    """Base tables of ``env`` named the site's prefix followed by one of ``names`` (case-sensitive)."""
    return is_true((F.col("env") == env) & (F.col("table_type") == "BASE TABLE")
                   & F.col("table_name").startswith(F.col("db_prefix"))
                   & F.expr("substr(table_name, length(db_prefix) + 1)").isin(list(names)))


def truncate_tables(catalog: DataFrame, names: Sequence[str] = TRUNCATE_TABLE_NAMES,
                    sites: Sequence[str] | None = None, env: str = "production") -> DataFrame:
    """Plugin log tables each site would empty, with the rows removed (NULL counts as 0)."""
    out = catalog.filter(truncatable(names, env))
    if sites is not None:
        out = out.filter(F.col("site").isin(list(sites)))
    return out.select("site", "table_name", F.coalesce("table_rows", F.lit(0)).cast("bigint").alias("rows_removed"))


# --- per-site counts ----------------------------------------------------------------


def sum_by_site(parts: Sequence[DataFrame], columns: Sequence[str], keys: Sequence[str] = ("site",)) -> DataFrame:
    """Union per-row count columns of several tables and sum them per key in one aggregation.

    A part lacking a column contributes 0, so every key seen in any part
    gets a row. Partial aggregation runs before the shuffle, so a hot site
    costs no more than any other.
    """
    cols = list(columns)
    aligned = [p.select(*keys, *[(F.col(c) if c in p.columns else F.lit(0)).cast("bigint").alias(c) for c in cols])
               for p in parts]
    union = reduce(DataFrame.unionByName, aligned)
    return union.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in cols])


def fleet_cleanup_counts(options: DataFrame, postmeta: DataFrame, posts: DataFrame, as_of: datetime) -> DataFrame:
    """Per site: expired transients, orphaned postmeta, stale auto-drafts and stale edit locks.

    Counts are independent and taken on the original tables; a site in any
    of the three tables gets a row, with 0 where nothing matches.
    """
    parts = [
        options.select("site", expired_timeout(as_of).cast("bigint").alias("transients_expired")),
        meta_counts(postmeta, posts, {"edit_locks": stale_edit_marker(as_of, ("_edit_lock",))}),
        posts.select("site", stale_auto_draft(as_of).cast("bigint").alias("auto_drafts")),
    ]
    cols = ["transients_expired", "orphaned_postmeta", "auto_drafts", "edit_locks"]
    return sum_by_site(parts, cols).select("site", *cols)


#: Estimated bytes a preview credits per removed orphan, auto-draft and transient.
PREVIEW_BYTES_PER_ORPHAN, PREVIEW_BYTES_PER_DRAFT, PREVIEW_BYTES_PER_TRANSIENT = 100, 50, 20


def cleanup_preview(options: DataFrame, postmeta: DataFrame, posts: DataFrame, actions: DataFrame,
                    catalog: DataFrame, as_of: datetime) -> DataFrame:
    """The single-site dry-run preview's counts for every site, with its estimated bytes saved.

    Unlike the cleanup itself, the preview counts every ``_edit_lock`` row
    of any age and reads plugin log sizes from the production catalog.
    """
    def catalog_rows(name: str) -> Column:
        return F.when(F.col("table_name") == F.concat("db_prefix", F.lit(name)),
                      F.coalesce("table_rows", F.lit(0))).otherwise(F.lit(0))

    prod = catalog.filter(F.col("env") == "production")
    plugin_logs = (prod.filter(F.col("table_name").isin(
        *[F.concat("db_prefix", F.lit(n)) for n in ("gravitysmtp_events", "ewwwio_images")]))
        .dropDuplicates(["site", "env", "table_name"]))
    parts = [
        options.select("site", expired_timeout(as_of).cast("bigint").alias("expired_transients")),
        meta_counts(postmeta, posts, {
            "edit_locks": equals_any_ci("meta_key", ["_edit_lock"]),
            "seopress_meta": ilike_any("meta_key", ["_seopress_%"]),
            "jetpack_cache": equals_any_ci("meta_key", ["_jetpack_related_posts_cache"])}),
        posts.select("site", stale_auto_draft(as_of).cast("bigint").alias("auto_drafts")),
        actions.select("site", failed_action().cast("bigint").alias("failed_actions")),
        catalog.select("site"),
        plugin_logs.select("site", catalog_rows("gravitysmtp_events").alias("gravitysmtp_events"),
                           catalog_rows("ewwwio_images").alias("ewww_images")),
    ]
    cols = ["expired_transients", "orphaned_postmeta", "auto_drafts", "edit_locks", "failed_actions",
            "seopress_meta", "jetpack_cache", "gravitysmtp_events", "ewww_images"]
    est = (F.col("orphaned_postmeta") * PREVIEW_BYTES_PER_ORPHAN + F.col("auto_drafts") * PREVIEW_BYTES_PER_DRAFT
           + F.col("expired_transients") * PREVIEW_BYTES_PER_TRANSIENT)
    return sum_by_site(parts, cols).select("site", *cols, est.cast("bigint").alias("estimated_bytes"))


def action_status_counts(actions: DataFrame) -> DataFrame:
    """Per site and queue status as stored: jobs, oldest and newest scheduled date."""
    return actions.groupBy("site", "status").agg(
        F.count(F.lit(1)).alias("actions"),
        F.min("scheduled_date_gmt").alias("oldest"),
        F.max("scheduled_date_gmt").alias("newest"))


# --- cleanup profiles -----------------------------------------------------------------


@dataclass(frozen=True)
class Profile:
    """An ordered list of rules; a row matching several is counted under the first."""

    name: str
    rules: tuple[str, ...]
    edit_marker_keys: tuple[str, ...] = EDIT_MARKER_KEYS


#: The table each rule removes rows from.
RULE_TABLES = {
    "expired_transients": "site_options", "finished_actions": "site_actions", "failed_actions": "site_actions",
    "orphaned_meta": "site_postmeta", "stale_auto_drafts": "site_posts", "stale_edit_markers": "site_postmeta",
    "purge_meta_patterns": "site_postmeta", "purge_meta_keys": "site_postmeta", "truncate_tables": "site_tables",
}


def changed_tables(profile: Profile) -> list[str]:
    """The tables a profile's rules can change, in rule order."""
    return list(dict.fromkeys(RULE_TABLES[r] for r in profile.rules))


PROFILES = {
    "full": Profile("full", (
        "expired_transients", "finished_actions", "failed_actions", "orphaned_meta", "stale_auto_drafts",
        "stale_edit_markers", "purge_meta_patterns", "purge_meta_keys", "truncate_tables")),
    "safe": Profile("safe", ("expired_transients", "orphaned_meta", "stale_auto_drafts", "stale_edit_markers"),
                    ("_edit_lock",)),
}


def _first_rule(profile: Profile, candidates: Sequence[tuple[str, Column]]) -> Column:
    """The first candidate rule (given in profile order) that is in the profile and holds."""
    expr = F.lit(None).cast("string")
    for rule, cond in reversed([rc for rc in candidates if rc[0] in profile.rules]):
        expr = F.when(cond, F.lit(rule)).otherwise(expr)
    return expr


def label_cleanup(tables: dict[str, DataFrame], as_of: datetime, profile: Profile,
                  finished_days: int = 31, missing: DataFrame | None = None) -> dict[str, DataFrame]:
    """Each site table plus ``_rule``: the profile's first rule removing the row, NULL if kept.

    Orphans are judged against the original posts, so meta of a draft that
    this run removes only becomes an orphan in the next run. ``missing`` may
    hold their :func:`missing_parents`, found once for several uses.
    """
    if missing is None:
        missing = missing_parents(tables["site_postmeta"], tables["site_posts"])
    options = label_transients(tables["site_options"], as_of)
    options = options.withColumn("_rule", _first_rule(profile, [("expired_transients", F.col("role").isNotNull())]))
    options = options.drop("role")
    actions = tables["site_actions"].withColumn("_rule", _first_rule(profile, [
        ("finished_actions", finished_action(as_of, finished_days)), ("failed_actions", failed_action())]))
    posts = tables["site_posts"].withColumn("_rule", _first_rule(profile, [
        ("stale_auto_drafts", stale_auto_draft(as_of))]))
    postmeta = with_orphan_flag(tables["site_postmeta"], missing)
    postmeta = postmeta.withColumn("_rule", _first_rule(profile, [
        ("orphaned_meta", F.col("_orphan")),
        ("stale_edit_markers", stale_edit_marker(as_of, profile.edit_marker_keys)),
        ("purge_meta_patterns", purge_pattern()),
        ("purge_meta_keys", purge_key()),
    ])).drop("_orphan")
    catalog = tables["site_tables"].withColumn("_rule", _first_rule(profile, [("truncate_tables", truncatable())]))
    return {"site_options": options, "site_actions": actions, "site_posts": posts,
            "site_postmeta": postmeta, "site_tables": catalog}


def removed_counts(labelled: dict[str, DataFrame], profile: Profile) -> DataFrame:
    """Rows removed per (site, rule of the profile); every site of any input gets every rule.

    Catalog rules count the emptied tables' rows rather than catalog rows.
    """
    hits = []
    for name, df in labelled.items():
        weight = F.coalesce("table_rows", F.lit(0)) if name == "site_tables" else F.lit(1)
        hits.append(df.filter(F.col("_rule").isNotNull())
                    .select("site", F.col("_rule").alias("rule"), weight.cast("bigint").alias("rows_removed")))
    sites = reduce(DataFrame.unionByName, [df.select("site") for df in labelled.values()]).distinct()
    zeros = sites.select("site", F.explode(F.array(*[F.lit(r) for r in profile.rules])).alias("rule"),
                         F.lit(0).cast("bigint").alias("rows_removed"))
    counted = reduce(DataFrame.unionByName, hits + [zeros])
    return (counted.groupBy("site", "rule").agg(F.sum("rows_removed").cast("bigint").alias("rows_removed"))
            .select(F.lit(profile.name).alias("profile"), "site", "rule", "rows_removed"))


def kept_tables(labelled: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The tables a cleanup leaves: removed rows dropped, emptied catalog tables at zero rows."""
    out = {}
    for name, df in labelled.items():
        if name == "site_tables":
            emptied = F.col("_rule").isNotNull()
            out[name] = (df.withColumn("table_rows", F.when(emptied, F.lit(0).cast("bigint")).otherwise(F.col("table_rows")))
                         .withColumn("data_length", F.when(emptied, F.lit(0).cast("bigint")).otherwise(F.col("data_length")))
                         .drop("_rule"))
        else:
            out[name] = df.filter(F.col("_rule").isNull()).drop("_rule")
    return out
