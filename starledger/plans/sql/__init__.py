"""Reference SQL for the queries, one file per query, written for DuckDB
over the source tables registered as views under their own names. The
test suite runs each file and compares its rows with the Spark query of
the same name."""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
