"""Ready-to-run jobs: each reads the landed tables under a root folder and returns a DataFrame.

Every job is a function ``(spark, root, **parameters)``. ``root`` holds one
Parquet table per name (``site_posts.parquet`` ...). Parameters default to
the documented values; ``as_of`` defaults to :data:`DEFAULT_AS_OF`, the
capture time of the landed snapshot, and a scheduled run passes its own.
"""

from __future__ import annotations

from datetime import datetime

#: Capture time (UTC) of the landed snapshot that retention rules are measured from.
DEFAULT_AS_OF = datetime(2024, 1, 31, 0, 0, 0)


def as_datetime(value: datetime | str | None) -> datetime:
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, str):
        return datetime.fromisoformat(value)
    return value


JOB_MODULES = ("cleanup", "catalog", "components", "options", "files", "logs", "cdn", "content", "fleet",
               "runs", "clone", "streams", "health")


def job_functions() -> dict:
    """Every job by name, as ``(spark, root, **parameters) -> DataFrame`` functions."""
    import importlib
    import inspect

    out = {}
    for mod_name in JOB_MODULES:
        mod = importlib.import_module(f"{__name__}.{mod_name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_"):
                out[name] = fn
    return out
