"""Site settings and accounts: URLs, option upserts and the account a clone resets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitelake.functions.exprs import url_host


def option_values(options: DataFrame, *names: str) -> DataFrame:
    """Per site with any option: the value of each named option (exact name), NULL if absent."""
    found = options.filter(F.col("option_name").isin(*names)).groupBy(F.col("site").alias("_site")).agg(
        *[F.max(F.when(F.col("option_name") == n, F.col("option_value"))).alias(n) for n in names])
    sites = options.select("site").distinct()
    return sites.join(found, F.col("site").eqNullSafe(F.col("_site")), "left").select("site", *names)


def without_trailing_slash(c):
    return F.regexp_replace(c, "/$", "")


def site_urls(options: DataFrame) -> DataFrame:
    """Per site: ``siteurl`` and ``home`` as stored, and whether they differ beyond one trailing slash."""
    v = option_values(options, "siteurl", "home")
    both = F.col("siteurl").isNotNull() & F.col("home").isNotNull()
    mismatch = F.when(both, without_trailing_slash(F.col("siteurl")) != without_trailing_slash(F.col("home")))
    return v.select("site", "siteurl", "home", mismatch.alias("mismatch"))


def site_homes(options: DataFrame) -> DataFrame:
    """Sites with a ``home`` option: its value, that value without a trailing slash, and its host."""
    homes = options.filter(F.col("option_name") == "home").groupBy("site").agg(F.max("option_value").alias("home"))
    return homes.select("site", "home", without_trailing_slash(F.col("home")).alias("home_url"),
                        url_host(F.col("home")).alias("home_host"))


def upsert_options(options: DataFrame, overrides: DataFrame) -> DataFrame:
    """Options after setting ``overrides`` (site, option_name, option_value).

    An existing row takes the new value and keeps its id and autoload; an
    absent one is inserted with autoload 'yes' and the next free ids of
    its site.
    """
    ov = overrides.select("site", "option_name", F.col("option_value").alias("_new")).dropDuplicates(
        ["site", "option_name"])
    existing = options.join(ov, ["site", "option_name"], "left").select(
        "site", "option_id", "option_name", F.coalesce("_new", "option_value").alias("option_value"), "autoload")
    top = options.groupBy("site").agg(F.max("option_id").alias("_top"))
    w = Window.partitionBy("site").orderBy("option_name")
    inserted = (ov.join(options.select("site", "option_name"), ["site", "option_name"], "left_anti")
                .join(top, "site", "left")
                .select("site", (F.coalesce("_top", F.lit(0)) + F.row_number().over(w)).cast("bigint").alias("option_id"),
                        "option_name", F.col("_new").alias("option_value"), F.lit("yes").alias("autoload")))
    return existing.unionByName(inserted)


def staging_overrides(options: DataFrame) -> DataFrame:
    """``blog_public = '0'`` for every site, hiding staging copies from search engines."""
    return options.select("site").distinct().select(
        "site", F.lit("blog_public").alias("option_name"), F.lit("0").alias("option_value"))


#: Account pick order when a clone resets a password.
ACCOUNT_RULES = ("user", "admin", "administrator", "id_1")


def reset_admin_credentials(users: DataFrame, mode: str = "push", user: str | None = None) -> DataFrame:
    """Per site, the account whose password a clone resets and the rule that picked it.

    Push: the given login, else login ``admin`` ignoring case (smallest
    ID), else the administrator with the smallest login, else ID 1. Pull
    skips the first two steps.
    """
    if mode not in ("push", "pull"):
        raise ValueError(f"mode must be 'push' or 'pull', not {mode!r}")
    is_admin_role = F.coalesce(F.array_contains("roles", "administrator"), F.lit(False))
    prio = F.lit(None).cast("int")
    steps = []
    if mode == "push" and user is not None:
        steps.append((1, F.col("user_login") == user))
    if mode == "push":
        steps.append((2, F.lower("user_login") == "admin"))
    steps += [(3, is_admin_role), (4, F.col("ID") == 1)]
    for rank, cond in reversed(steps):
        prio = F.when(F.coalesce(cond, F.lit(False)), F.lit(rank)).otherwise(prio)
    login_key = F.when(prio == 3, F.col("user_login")).otherwise(F.lit(""))
    picks = (users.withColumn("_prio", prio).filter(F.col("_prio").isNotNull())
             .groupBy("site").agg(F.min(F.struct(F.col("_prio").alias("p"), login_key.alias("k"), F.col("ID").alias("i"),
                                                 F.col("user_login").alias("l"))).alias("_pick")))
    rule = F.element_at(F.array(*[F.lit(r) for r in ACCOUNT_RULES]), F.col("_pick.p"))
    return picks.select("site", F.col("_pick.i").alias("user_id"), F.col("_pick.l").alias("user_login"),
                        rule.alias("rule"))


def reset_passwords(users: DataFrame, picks: DataFrame, password_hash: str) -> DataFrame:
    """The users table with only each site's picked account's ``user_pass`` replaced by a caller-given hash."""
    chosen = picks.select("site", F.col("user_id").alias("ID"), F.lit(True).alias("_chosen"))
    joined = users.join(chosen, ["site", "ID"], "left")
    return joined.withColumn("user_pass", F.when(F.col("_chosen"), F.lit(password_hash)).otherwise(F.col("user_pass"))
                             ).select(*users.columns)
