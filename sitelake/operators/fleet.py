"""Site registries and fleet runs: which sites a run covers, their status and the run report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitelake.functions.exprs import is_true, matches_any_glob

#: One server entry of a registry. Only the API URL is read from ``env``, so
#: credentials stored next to it are never loaded.
SERVER = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("command", T.StringType()),
    T.StructField("args", T.ArrayType(T.StringType())),
    T.StructField("env", T.StructType([T.StructField("WP_API_URL", T.StringType())])),
])
REGISTRY = T.StructType([
    T.StructField("mcpServers", T.MapType(T.StringType(), SERVER)),
    T.StructField("projects", T.MapType(T.StringType(), T.StructType([
        T.StructField("mcpServers", T.MapType(T.StringType(), SERVER))]))),
])

#: Registry entries naming a site start with this.
SITE_ENTRY_PREFIX = "wordpress-"
#: Argument that marks a server as a proxy to a remote site's API.
REMOTE_PROXY_PACKAGE = "mcp-wordpress-remote"


def _first_flag(args: Column, flag: str) -> Column:
    hit = F.filter(F.coalesce(args, F.array().cast("array<string>")), lambda a: a.startswith(flag))
    return F.coalesce(F.substr(F.get(hit, 0), F.lit(len(flag) + 1)), F.lit(""))


def transport(server: Column) -> Column:
    """'http-proxy', 'stdio-local', else the declared type, else 'unknown'."""
    proxied = F.exists(F.coalesce(server["args"], F.array().cast("array<string>")),
                       lambda a: a.contains(REMOTE_PROXY_PACKAGE))
    return (F.when(is_true((server["command"] == "npx") & proxied), "http-proxy")
            .when(is_true(server["command"] == "wp"), "stdio-local")
            .when(server["type"].isNotNull(), server["type"]).otherwise("unknown"))


def flatten_registry(docs: DataFrame) -> DataFrame:
    """One row per site entry of each registry document, at user or project scope.

    Unparseable documents give no rows; a name present in both scopes gives
    a row for each.
    """
    parsed = docs.select("doc_id", F.from_json("json", REGISTRY, {"mode": "PERMISSIVE"}).alias("r"))
    user = parsed.select("doc_id", F.lit("user").alias("scope"), F.explode("r.mcpServers").alias("name", "s"))
    projects = (parsed.select("doc_id", F.explode("r.projects").alias("pkey", "p"))
                .select("doc_id", F.concat(F.lit("project:"), "pkey").alias("scope"),
                        F.explode("p.mcpServers").alias("name", "s")))
    entries = user.unionByName(projects).filter(F.col("name").startswith(SITE_ENTRY_PREFIX))
    t = transport(F.col("s"))
    path = F.when(t == "stdio-local", _first_flag(F.col("s.args"), "--path=")).otherwise(F.lit(""))
    url = (F.when(t == "stdio-local", _first_flag(F.col("s.args"), "--url="))
           .when(t == "http-proxy", F.coalesce(F.col("s.env.WP_API_URL"), F.lit(""))).otherwise(F.lit("")))
    return entries.select("doc_id", "name", "scope", t.alias("transport"), path.alias("path"), url.alias("url"))


def site_name_match(name: Column, globs: Sequence[str]) -> Column:
    """The name, or the name without the ``wordpress-`` prefix, matches one of the globs."""
    bare = F.regexp_replace(name, f"^{SITE_ENTRY_PREFIX}", "")
    return matches_any_glob(name, globs) | matches_any_glob(bare, globs)


def site_filter(only: Sequence[str] = (), exclude: Sequence[str] = ()) -> Column:
    """Kept: matching some ``only`` glob (all when empty) and no ``exclude`` glob; exclude wins."""
    keep = F.lit(True) if not only else site_name_match(F.col("name"), only)
    return keep & ~site_name_match(F.col("name"), exclude)


def filter_sites(names: DataFrame, only: Sequence[str] = (), exclude: Sequence[str] = ()) -> DataFrame:
    """Distinct names kept by the only and exclude globs."""
    return names.select("name").distinct().filter(site_filter(only, exclude))


def site_of(name: Column) -> Column:
    return F.regexp_replace(name, f"^{SITE_ENTRY_PREFIX}", "")


#: Error texts of entries a fleet run skips.
REMOTE_SKIP_ERROR = "remote site — not implemented in v1"
UNKNOWN_TRANSPORT_ERROR = "unknown transport: "
MISSING_PATH_ERROR = "path not found: "


def run_status(dry_run: bool) -> tuple[Column, Column]:
    """(status, errors) of a registry entry in a fleet run, by the fleet's skip rules."""
    t, path = F.col("transport"), F.col("path")
    status = (F.when(t == "http-proxy", "skipped").when(t != "stdio-local", "skipped").when(path == "", "skipped")
              .otherwise("dry-run" if dry_run else "success"))
    error = (F.when(t == "http-proxy", F.lit(REMOTE_SKIP_ERROR))
             .when(t != "stdio-local", F.concat(F.lit(UNKNOWN_TRANSPORT_ERROR), t))
             .when(path == "", F.concat(F.lit(MISSING_PATH_ERROR), path)))
    errors = F.when(error.isNull(), F.array().cast("array<string>")).otherwise(F.array(error))
    return status, errors


def fleet_entries(docs: DataFrame, only: Sequence[str] = (), exclude: Sequence[str] = (),
                  dry_run: bool = False) -> DataFrame:
    """Registry site entries a fleet run covers, with their status, errors and the site they name."""
    status, errors = run_status(dry_run)
    return (flatten_registry(docs).filter(site_filter(only, exclude))
            .withColumn("status", status).withColumn("errors", errors).withColumn("site", site_of(F.col("name"))))


def _object_json(fields: Column, extra: list[tuple[str, Column]]) -> Column:
    """JSON text of a struct, with more ``"key": <json text>`` members appended after its own."""
    head = F.regexp_replace(F.to_json(fields, JSON_OPTIONS), r"\}$", "")
    tail = [F.concat(F.lit(f',"{k}":'), v) for k, v in extra]
    return F.concat(head, *tail, F.lit("}"))


#: JSON written by the reports: null fields kept, times as ISO 8601 UTC.
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'"}


def fleet_run_report(runs: DataFrame, operation: str, dry_run: bool, started_at: Column, finished_at: Column,
                     detail_columns: Sequence[str]) -> DataFrame:
    """One row summarising a fleet run: totals, skipped names and the JSON report document.

    The report lists one element per registry entry (sorted by name), so
    its size follows the registry, not the sites' data. Empty paths and URLs
    become JSON null, null fields are kept, and skipped entries have empty
    details.
    """
    skipped = F.col("status") == "skipped"
    details = (F.when(skipped, F.lit("{}")).otherwise(F.to_json(F.struct(*detail_columns), JSON_OPTIONS))
               if detail_columns else F.lit("{}"))
    head = F.struct("name", "transport", F.nullif(F.col("path"), F.lit("")).alias("path"),
                    F.nullif(F.col("url"), F.lit("")).alias("url"), "status")
    site_json = _object_json(head, [("details", details), ("errors", F.to_json("errors"))])
    order = F.struct("name", "scope", "doc_id")
    agg = runs.agg(
        F.count(F.lit(1)).cast("bigint").alias("total"),
        F.count_if(F.col("status").isin("success", "dry-run")).cast("bigint").alias("succeeded"),
        F.count_if(F.col("status") == "failed").cast("bigint").alias("failed"),
        F.count_if(skipped).cast("bigint").alias("skipped"),
        F.array_sort(F.array_distinct(F.collect_list(F.when(skipped, F.col("name"))))).alias("skipped_names"),
        F.transform(F.array_sort(F.collect_list(F.struct(order.alias("o"), site_json.alias("j")))),
                    lambda e: e["j"]).alias("sites"))
    top = F.struct(F.lit(operation).alias("operation"), started_at.alias("started_at"),
                   finished_at.alias("finished_at"), F.lit(dry_run).alias("dry_run"))
    sites = F.concat(F.lit("["), F.array_join(F.coalesce("sites", F.array().cast("array<string>")), ","), F.lit("]"))
    summary = F.to_json(F.struct("total", "succeeded", "failed", "skipped"), JSON_OPTIONS)
    doc = _object_json(top, [("sites", sites), ("summary", summary)])
    return agg.select(
        F.lit(operation).alias("operation"), F.lit(dry_run).alias("dry_run"), "total", "succeeded", "failed", "skipped",
        F.coalesce("skipped_names", F.array().cast("array<string>")).alias("skipped_names"), doc.alias("report_json"))
