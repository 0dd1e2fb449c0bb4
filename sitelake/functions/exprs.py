"""Column expressions shared by the operators.

All of them compile to built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

import calendar
import re
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

#: Leading number of a text value, the way MySQL reads text compared with a number.
LOOSE_NUMBER_PATTERN = r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)"


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def loose_number(c: ColumnOrName) -> Column:
    """Text read as a number: its leading number as a double, 0 if it has none, NULL stays NULL.

    ``'1700000000:1'`` is 1700000000, ``'abc'`` and ``''`` are 0, ``' 12x'``
    is 12 and ``'1e3z'`` is 1000.
    """
    c = col(c)
    lead = F.regexp_extract(c, LOOSE_NUMBER_PATTERN, 1)
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(
        F.coalesce(lead.try_cast("double"), F.lit(0.0)))


def is_true(c: Column) -> Column:
    """A predicate with NULL read as false, as a SQL ``WHERE`` or ``DELETE`` reads it."""
    return F.coalesce(c, F.lit(False))


def ilike_any(c: ColumnOrName, patterns: Iterable[str]) -> Column:
    """SQL ``LIKE`` ignoring case against any of ``patterns``; ``_`` is a one-character wildcard."""
    c = col(c)
    out = None
    for p in patterns:
        term = c.ilike(p)
        out = term if out is None else (out | term)
    return is_true(out if out is not None else F.lit(False))


def equals_any_ci(c: ColumnOrName, values: Iterable[str]) -> Column:
    """Exact equality ignoring case with any of ``values``; NULL never matches."""
    return is_true(F.lower(col(c)).isin([v.lower() for v in values]))


def glob_regex(glob: str) -> str:
    """An anchored Java regex for a shell glob (``*``, ``?``, ``[...]``), case-sensitive."""
    out, i = [], 0
    while i < len(glob):
        ch = glob[i]
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        elif ch == "[":
            j = glob.find("]", i + 2 if i + 1 < len(glob) and glob[i + 1] in "!^" else i + 1)
            if j < 0:
                out.append(re.escape(ch))
            else:
                body = glob[i + 1:j]
                neg = body[:1] in ("!", "^")
                body = body[1:] if neg else body
                body = body.replace("\\", "\\\\").replace("[", "\\[")
                out.append("[" + ("^" if neg else "") + body + "]")
                i = j
        else:
            out.append(re.escape(ch))
        i += 1
    return "^" + "".join(out) + "$"


def matches_any_glob(c: ColumnOrName, globs: Sequence[str]) -> Column:
    """True when the whole value matches one of the shell globs."""
    c = col(c)
    if not globs:
        return F.lit(False)
    # Java's $ also matches before a last line end, and its dot stops at line ends.
    return is_true(c.rlike("|".join(f"(?s:{glob_regex(g)[:-1]}\\z)" for g in globs)))


def epoch_seconds(dt: datetime) -> int:
    """Whole epoch seconds of a naive UTC datetime."""
    return calendar.timegm(dt.utctimetuple())


def ntz(dt: datetime) -> Column:
    """A TIMESTAMP_NTZ literal (wall-clock value, no zone)."""
    return F.expr(f"TIMESTAMP_NTZ'{dt:%Y-%m-%d %H:%M:%S.%f}'")


def instant(dt: datetime) -> Column:
    """A TIMESTAMP (UTC instant) literal, independent of the session zone."""
    micros = epoch_seconds(dt) * 1_000_000 + dt.microsecond
    return F.timestamp_micros(F.lit(micros))


def cutoff(as_of: datetime, days: int) -> datetime:
    return as_of - timedelta(days=days)


def utc_date(ts: ColumnOrName) -> Column:
    """Calendar date of a UTC instant, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / 86_400_000_000).cast("int"))


def utc_hour_start(ts: ColumnOrName) -> Column:
    """Start of the UTC hour holding an instant."""
    return F.timestamp_micros(F.floor(F.unix_micros(col(ts)) / 3_600_000_000) * 3_600_000_000)


def strip_ws(c: ColumnOrName) -> Column:
    """Remove leading and trailing white space (not only blanks)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


#: Scheme, account, host and path of a URL.
URL_PARTS = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^/?#:\[\]]*)(?::[0-9]*)?(?=[/?#]|\z)([^?#]*)"


def _url_part(c: Column, part: int) -> Column:
    """A group of :data:`URL_PARTS`, NULL unless there are a scheme and a host, no white space and only valid %-escapes."""
    valid = (F.regexp_extract(c, URL_PARTS, 1) != "") & ~c.rlike(r"\s|%(?![0-9A-Fa-f]{2})")
    return F.when(valid, F.regexp_extract(c, URL_PARTS, part))


def url_host(c: ColumnOrName) -> Column:
    """Host of a URL, NULL when it is not valid."""
    return _url_part(col(c), 1)


def url_path(c: ColumnOrName) -> Column:
    """Path of a URL without the query, NULL when the URL is not valid."""
    return _url_part(col(c), 2)


def human_bytes(c: ColumnOrName) -> Column:
    """GB, MB or KB (base 1024) to two places, else ``N B``, rounding ties to even like C printf."""
    b = col(c).cast("decimal(38,0)")

    def unit(power: int, name: str) -> Column:
        scaled = F.bround(b / F.lit(1024 ** power).cast("decimal(38,0)"), 2).cast("decimal(38,2)")
        return F.concat(scaled.cast("string"), F.lit(f" {name}"))

    return (F.when(b >= 1024 ** 3, unit(3, "GB")).when(b >= 1024 ** 2, unit(2, "MB"))
            .when(b >= 1024, unit(1, "KB")).otherwise(F.format_string("%d B", b.cast("long"))))
