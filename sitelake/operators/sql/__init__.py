"""Reference SQL (DuckDB dialect) stating what some queries return, used to test them.

Each file is one SELECT over the landed tables registered as views under
their own names, with the default parameters written in.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SELECT for query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
