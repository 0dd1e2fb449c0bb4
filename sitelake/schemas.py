"""Declared schemas of the landed tables.

Every site table carries ``site`` (the site's slug); ids are unique only
within a site, so every join on an id also joins on ``site``.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, B = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType()
NTZ, TS = T.TimestampNTZType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "site_posts": _struct(
        ("site", S), ("ID", L), ("post_author", L), ("post_date", NTZ), ("post_date_gmt", NTZ),
        ("post_status", S), ("post_type", S), ("post_title", S), ("post_name", S),
        ("post_content", S), ("guid", S), ("post_parent", L)),
    "site_postmeta": _struct(
        ("site", S), ("meta_id", L), ("post_id", L), ("meta_key", S), ("meta_value", S)),
    "site_options": _struct(
        ("site", S), ("option_id", L), ("option_name", S), ("option_value", S), ("autoload", S)),
    "site_actions": _struct(
        ("site", S), ("action_id", L), ("hook", S), ("status", S), ("scheduled_date_gmt", NTZ),
        ("last_attempt_gmt", NTZ), ("args", S), ("claim_id", L)),
    "site_users": _struct(
        ("site", S), ("ID", L), ("user_login", S), ("user_email", S), ("user_registered", NTZ),
        ("roles", T.ArrayType(S)), ("user_pass", S)),
    "site_components": _struct(
        ("site", S), ("env", S), ("kind", S), ("name", S), ("status", S), ("version", S),
        ("update", S), ("update_version", S)),
    "site_tables": _struct(
        ("site", S), ("env", S), ("db_prefix", S), ("table_name", S), ("table_type", S),
        ("engine", S), ("table_rows", L), ("data_length", L), ("index_length", L)),
    "upload_files": _struct(
        ("site", S), ("env", S), ("path", S), ("size", L), ("mtime", TS)),
    "edge_requests": _struct(
        ("request_id", L), ("zone", S), ("ts", TS), ("received_at", TS), ("method", S), ("url", S),
        ("cookie", S), ("status", I), ("bytes", L), ("visitor", S), ("headers", S), ("probe", S)),
    "plugin_trials": _struct(
        ("site", S), ("trial", I), ("plugin", S), ("deactivated", B), ("reachable", B),
        ("started_at", TS), ("log_lines", T.ArrayType(S))),
    "zone_configs": _struct(
        ("zone_id", S), ("name", S), ("position", I), ("fetched_at", TS), ("settings_json", S),
        ("rulesets_json", S), ("home_html", S)),
    "fleet_registry": _struct(
        ("doc_id", L), ("workstation", S), ("captured_at", TS), ("json", S)),
}

#: Tables holding one site database each, keyed by their logical name.
SITE_DB_TABLES = ("site_posts", "site_postmeta", "site_options", "site_actions", "site_users")
